SELECT researcher_id, researcher_name,
       coalesce(substring(email, 1, 3), '') || '...' || chr(13) || chr(10) || '@'
         || coalesce(split_part(email, '@', 2), '') AS masked_email,
       degree, active
FROM researcher
