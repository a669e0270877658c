SELECT DISTINCT publication_id, researcher_id
FROM (SELECT publication_id, unnest(author_ids) AS researcher_id FROM publication)
WHERE researcher_id IS NOT NULL
