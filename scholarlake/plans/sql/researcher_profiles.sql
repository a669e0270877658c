SELECT r.researcher_id, r.researcher_name,
       (SELECT count(*) FROM memb m WHERE m.researcher_id = r.researcher_id) AS project_count,
       (SELECT count(*) FROM labl l WHERE l.researcher_id = r.researcher_id) AS lab_count,
       (SELECT count(*) FROM auth a WHERE a.researcher_id = r.researcher_id) AS publication_count,
       (SELECT count(DISTINCT o.researcher_id) FROM auth a JOIN auth o USING (publication_id)
        WHERE a.researcher_id = r.researcher_id AND o.researcher_id <> a.researcher_id) AS coauthor_count,
       (SELECT coalesce(sum(s.event_hours), 0)::BIGINT FROM enrol e JOIN sci_event s USING (event_id)
        WHERE e.researcher_id = r.researcher_id) AS event_hours,
       (SELECT count(*) FROM report t SEMI JOIN project USING (project_id)
        WHERE t.researcher_id = r.researcher_id) AS report_count,
       (SELECT count(*) FROM ev SEMI JOIN project USING (project_id)
        WHERE ev.researcher_id = r.researcher_id) AS evaluation_count,
       (SELECT avg(ev.score) FROM ev SEMI JOIN project USING (project_id)
        WHERE ev.researcher_id = r.researcher_id) AS avg_score
FROM researcher r
