, ra AS (SELECT DISTINCT pl.researcher_id, l.area FROM labl pl JOIN lab l USING (lab_id)),
rs AS (
  SELECT r.researcher_id, r.researcher_name, r.degree, ra.area, avg(e.score)::DOUBLE AS avg_score
  FROM researcher r JOIN ev e USING (researcher_id) JOIN ra USING (researcher_id)
  GROUP BY r.researcher_id, r.researcher_name, r.degree, ra.area)
SELECT researcher_name, degree, area, avg_score,
       avg(avg_score) OVER (PARTITION BY degree, area) AS peer_avg_score
FROM rs
