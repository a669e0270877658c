SELECT r.researcher_name, p.project_name, count(*) AS report_count
FROM report x JOIN researcher r USING (researcher_id) JOIN project p USING (project_id)
WHERE x.submitted_on >= CAST(DATE '2026-07-01' - INTERVAL 90 DAY AS DATE)
GROUP BY r.researcher_name, p.project_name
