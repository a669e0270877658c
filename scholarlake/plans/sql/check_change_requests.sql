SELECT request_seq, kind,
       CASE WHEN kind IS NULL OR kind NOT IN ('register', 'enrol', 'discontinue') THEN 'kind'
            ELSE 'missing' END AS reason
FROM change_request
WHERE kind IS NULL OR kind NOT IN ('register', 'enrol', 'discontinue')
   OR (kind = 'register' AND (researcher_name IS NULL OR email IS NULL OR degree IS NULL
                              OR workload_hours IS NULL OR project_id IS NULL OR lab_id IS NULL))
   OR (kind = 'enrol' AND (researcher_id IS NULL OR event_id IS NULL))
   OR (kind = 'discontinue' AND project_id IS NULL)
