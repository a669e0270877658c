SELECT p.project_name, r.researcher_name, avg(e.score)::DOUBLE AS avg_score,
       count(*) AS evaluation_count
FROM ev e JOIN researcher r USING (researcher_id) JOIN project p USING (project_id)
GROUP BY p.project_name, r.researcher_name
