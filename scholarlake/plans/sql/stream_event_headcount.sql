SELECT x.event_id, s.event_name, count(*) AS enrolled_count
FROM enrol x JOIN sci_event s USING (event_id)
GROUP BY x.event_id, s.event_name
