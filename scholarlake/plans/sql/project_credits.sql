SELECT p.project_id, count(a.publication_id) AS credits
FROM project p LEFT JOIN memb m ON m.project_id = p.project_id
LEFT JOIN auth a ON a.researcher_id = m.researcher_id
GROUP BY p.project_id
