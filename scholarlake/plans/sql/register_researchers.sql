, req AS (SELECT * FROM change_request WHERE kind = 'register'),
flags AS (
  SELECT r.request_seq, r.email,
         coalesce(r.project_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM project p WHERE p.project_id = r.project_id AND p.status = 'A'), false)
           AS project_ok,
         coalesce(r.researcher_name IS NOT NULL AND r.email IS NOT NULL AND r.degree IS NOT NULL
                  AND r.workload_hours IS NOT NULL AND length(r.researcher_name) <= 255
                  AND length(r.email) <= 255 AND length(r.degree) <= 100, false) AS fields_ok,
         EXISTS (SELECT 1 FROM researcher x WHERE x.email = r.email) AS taken,
         coalesce(r.lab_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM lab l WHERE l.lab_id = r.lab_id), false) AS lab_ok
  FROM req r),
claims AS (
  SELECT email, min(request_seq) AS first_seq FROM flags
  WHERE project_ok AND fields_ok AND NOT taken AND lab_ok GROUP BY email),
decided AS (
  SELECT f.request_seq,
         CASE WHEN NOT f.project_ok THEN 'project'
              WHEN NOT f.fields_ok THEN 'field'
              WHEN f.taken OR coalesce(c.first_seq < f.request_seq, false) THEN 'email'
              WHEN NOT f.lab_ok THEN 'lab' END AS reason
  FROM flags f LEFT JOIN claims c USING (email))
SELECT request_seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN
         (SELECT coalesce(max(researcher_id), 0) FROM researcher)
         + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_seq) END
         AS researcher_id
FROM decided
