SELECT r.researcher_name, r.scholarship_type, p.project_name, p.end_date,
       count(*) OVER (PARTITION BY r.researcher_id) AS holder_project_count
FROM researcher r JOIN memb m USING (researcher_id) JOIN project p USING (project_id)
WHERE r.scholarship_type IS NOT NULL
  AND p.end_date BETWEEN DATE '2026-07-01' AND CAST(DATE '2026-07-01' + INTERVAL 3 MONTH AS DATE)
