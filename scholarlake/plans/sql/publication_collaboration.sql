SELECT p.title, count(*) AS author_count,
       string_agg(DISTINCT r.degree, ', ' ORDER BY r.degree) AS degrees
FROM publication p JOIN auth a USING (publication_id) JOIN researcher r USING (researcher_id)
GROUP BY p.publication_id, p.title
HAVING count(*) > 1
