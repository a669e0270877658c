SELECT r.degree,
       CASE WHEN r.scholarship_type IS NOT NULL THEN 'Bolsista' ELSE 'Não Bolsista' END
         AS scholarship_status,
       count(DISTINCT r.researcher_id) AS researcher_count, avg(e.score)::DOUBLE AS avg_score
FROM researcher r JOIN ev e USING (researcher_id)
GROUP BY 1, 2
