, req AS (SELECT request_seq, project_id FROM change_request WHERE kind = 'discontinue'),
firsts AS (
  SELECT project_id, min(request_seq) AS first_seq FROM req
  WHERE project_id IN (SELECT project_id FROM project) GROUP BY project_id),
sizes AS (
  SELECT project_id, count(*) AS n
  FROM (SELECT DISTINCT researcher_id, project_id FROM researcher_project)
  GROUP BY project_id)
SELECT q.request_seq, q.project_id,
       CAST(CASE WHEN q.request_seq = f.first_seq THEN coalesce(s.n, 0) ELSE 0 END AS BIGINT)
         AS memberships_removed
FROM req q LEFT JOIN firsts f USING (project_id) LEFT JOIN sizes s USING (project_id)
