SELECT r.researcher_name, p.project_name, e.score, e.evaluated_on,
       avg(e.score) OVER (PARTITION BY e.project_id)::DOUBLE AS project_avg_score
FROM ev e JOIN researcher r USING (researcher_id) JOIN project p USING (project_id)
