, pc AS (SELECT researcher_id, count(*) AS project_count FROM memb GROUP BY researcher_id)
SELECT r.researcher_name, pc.project_count, avg(e.score)::DOUBLE AS avg_score
FROM researcher r JOIN pc USING (researcher_id) JOIN ev e USING (researcher_id)
GROUP BY r.researcher_name, pc.project_count
