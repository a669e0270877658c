SELECT f.funder_name, count(*) AS project_count, sum(p.budget)::DECIMAL(25,2) AS total_budget
FROM funder f JOIN fund x USING (funder_id) JOIN project p USING (project_id)
WHERE f.active = 'S'
GROUP BY f.funder_name
