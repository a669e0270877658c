SELECT r.researcher_name, sum(s.event_hours)::BIGINT AS total_hours
FROM enrol x JOIN researcher r USING (researcher_id) JOIN sci_event s USING (event_id)
GROUP BY r.researcher_name
HAVING sum(s.event_hours) > 0
