SELECT r.researcher_name, CAST(year(s.event_date) AS INTEGER) AS year,
       count(*) AS event_count, sum(s.event_hours)::BIGINT AS total_hours
FROM enrol x JOIN researcher r USING (researcher_id) JOIN sci_event s USING (event_id)
GROUP BY r.researcher_name, year(s.event_date)
