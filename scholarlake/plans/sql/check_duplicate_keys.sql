SELECT * FROM (
  SELECT 'funder' AS relation, funder_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM funder WHERE funder_id IS NOT NULL GROUP BY funder_id
  UNION ALL SELECT 'lab' AS relation, lab_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM lab WHERE lab_id IS NOT NULL GROUP BY lab_id
  UNION ALL SELECT 'equipment' AS relation, equipment_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM equipment WHERE equipment_id IS NOT NULL GROUP BY equipment_id
  UNION ALL SELECT 'project' AS relation, project_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM project WHERE project_id IS NOT NULL GROUP BY project_id
  UNION ALL SELECT 'researcher' AS relation, researcher_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM researcher WHERE researcher_id IS NOT NULL GROUP BY researcher_id
  UNION ALL SELECT 'evaluation' AS relation, evaluation_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM evaluation WHERE evaluation_id IS NOT NULL GROUP BY evaluation_id
  UNION ALL SELECT 'report' AS relation, report_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM report WHERE report_id IS NOT NULL GROUP BY report_id
  UNION ALL SELECT 'sci_event' AS relation, event_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM sci_event WHERE event_id IS NOT NULL GROUP BY event_id
  UNION ALL SELECT 'publication' AS relation, publication_id AS id_1, CAST(NULL AS BIGINT) AS id_2, count(*) AS copies FROM publication WHERE publication_id IS NOT NULL GROUP BY publication_id
  UNION ALL SELECT 'researcher_project', researcher_id, project_id, count(*) FROM researcher_project WHERE researcher_id IS NOT NULL AND project_id IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL SELECT 'researcher_event', researcher_id, event_id, count(*) FROM researcher_event WHERE researcher_id IS NOT NULL AND event_id IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL SELECT 'authorship', publication_id, e, count(*) FROM (SELECT publication_id, unnest(author_ids) AS e FROM publication) WHERE publication_id IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL SELECT 'funder_project', e, project_id, count(*) FROM (SELECT project_id, unnest(funder_ids) AS e FROM project) WHERE project_id IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL SELECT 'researcher_lab', researcher_id, e, count(*) FROM (SELECT researcher_id, unnest(lab_ids) AS e FROM researcher) WHERE researcher_id IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2, 3
)
WHERE copies >= 2
