SELECT r.researcher_name, p.category, count(*) AS publication_count
FROM auth a JOIN researcher r USING (researcher_id) JOIN publication p USING (publication_id)
GROUP BY r.researcher_name, p.category
