SELECT p.project_name, r.degree, count(*) AS researcher_count
FROM memb m JOIN project p USING (project_id) JOIN researcher r USING (researcher_id)
WHERE p.status = 'A'
GROUP BY p.project_name, r.degree
