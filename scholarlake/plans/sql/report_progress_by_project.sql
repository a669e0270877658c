, ranked AS (
  SELECT project_id, progress, submitted_on,
         row_number() OVER (PARTITION BY project_id
                            ORDER BY submitted_on DESC, report_id DESC) AS pos,
         count(*) OVER (PARTITION BY project_id) AS report_count
  FROM report)
SELECT p.project_id, p.project_name, p.status, r.report_count,
       r.submitted_on AS last_submitted_on, r.progress AS latest_progress
FROM ranked r JOIN project p USING (project_id)
WHERE r.pos = 1
