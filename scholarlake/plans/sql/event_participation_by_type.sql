SELECT r.researcher_name, s.event_type, count(*) AS event_count
FROM enrol x JOIN researcher r USING (researcher_id) JOIN sci_event s USING (event_id)
GROUP BY r.researcher_name, s.event_type
