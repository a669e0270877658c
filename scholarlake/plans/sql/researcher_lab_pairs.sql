SELECT DISTINCT researcher_id, lab_id
FROM (SELECT researcher_id, unnest(lab_ids) AS lab_id FROM researcher)
WHERE lab_id IS NOT NULL
