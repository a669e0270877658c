, per_area AS (
  SELECT l.area, count(DISTINCT a.publication_id) AS publication_count,
         count(DISTINCT pl.researcher_id) AS researcher_count
  FROM lab l JOIN labl pl USING (lab_id) LEFT JOIN auth a ON a.researcher_id = pl.researcher_id
  GROUP BY l.area)
SELECT area, publication_count, researcher_count,
       rank() OVER (ORDER BY publication_count DESC) AS rank
FROM per_area
