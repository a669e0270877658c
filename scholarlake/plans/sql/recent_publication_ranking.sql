, counts AS (
  SELECT r.researcher_name, count(*) AS publication_count
  FROM auth a JOIN researcher r USING (researcher_id) JOIN publication p USING (publication_id)
  WHERE p.published_on >= DATE '2023-01-01'
  GROUP BY r.researcher_name)
SELECT researcher_name, publication_count,
       rank() OVER (ORDER BY publication_count DESC) AS rank
FROM counts
