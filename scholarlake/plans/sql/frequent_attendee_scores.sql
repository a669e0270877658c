, ec AS (SELECT researcher_id, count(*) AS event_count FROM enrol GROUP BY researcher_id)
SELECT r.researcher_name, ec.event_count, avg(e.score)::DOUBLE AS avg_score
FROM researcher r JOIN ev e USING (researcher_id) JOIN ec USING (researcher_id)
WHERE ec.event_count * (SELECT count(*) FROM ec) > (SELECT sum(event_count) FROM ec)
GROUP BY r.researcher_id, r.researcher_name, ec.event_count
