SELECT r.degree, p.status, count(DISTINCT r.researcher_id) AS researcher_count
FROM memb m JOIN researcher r USING (researcher_id) JOIN project p USING (project_id)
WHERE p.status IN ('A', 'C', 'P')
GROUP BY r.degree, p.status
