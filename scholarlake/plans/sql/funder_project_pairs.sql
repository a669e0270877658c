SELECT DISTINCT funder_id, project_id
FROM (SELECT project_id, unnest(funder_ids) AS funder_id FROM project)
WHERE funder_id IS NOT NULL
