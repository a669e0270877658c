, req AS (SELECT request_seq, researcher_id, event_id FROM change_request WHERE kind = 'enrol'),
flags AS (
  SELECT q.request_seq, q.researcher_id, q.event_id,
         coalesce(r.researcher_id IS NOT NULL AND r.active IS NOT NULL AND r.active <> 'S', false)
           AS inactive,
         EXISTS (SELECT 1 FROM enrol x
                 WHERE x.researcher_id = q.researcher_id AND x.event_id = q.event_id) AS enrolled,
         coalesce(r.researcher_id IS NOT NULL
                  AND EXISTS (SELECT 1 FROM sci_event s WHERE s.event_id = q.event_id), false)
           AS known
  FROM req q LEFT JOIN researcher r ON r.researcher_id = q.researcher_id),
firsts AS (
  SELECT researcher_id, event_id, min(request_seq) AS first_seq FROM flags
  WHERE NOT inactive AND NOT enrolled AND known GROUP BY researcher_id, event_id),
decided AS (
  SELECT f.request_seq,
         CASE WHEN f.inactive THEN 'inactive'
              WHEN f.enrolled OR coalesce(x.first_seq < f.request_seq, false) THEN 'enrolled'
              WHEN NOT f.known THEN 'unknown' END AS reason
  FROM flags f LEFT JOIN firsts x
    ON x.researcher_id = f.researcher_id AND x.event_id = f.event_id)
SELECT request_seq, reason IS NULL AS accepted, reason FROM decided
