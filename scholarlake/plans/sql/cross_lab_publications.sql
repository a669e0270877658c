SELECT p.title, count(*) AS lab_count
FROM (SELECT DISTINCT a.publication_id, pl.lab_id FROM auth a JOIN labl pl USING (researcher_id)) x
JOIN publication p USING (publication_id)
GROUP BY p.title
HAVING count(*) >= 2
