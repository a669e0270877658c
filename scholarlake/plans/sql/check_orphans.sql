SELECT DISTINCT * FROM (
  SELECT 'equipment.lab_id' AS relation, equipment_id AS row_id, lab_id AS missing_id FROM equipment WHERE lab_id IS NOT NULL AND lab_id NOT IN (SELECT lab_id FROM lab WHERE lab_id IS NOT NULL)
  UNION ALL SELECT 'evaluation.researcher_id' AS relation, evaluation_id AS row_id, researcher_id AS missing_id FROM evaluation WHERE researcher_id IS NOT NULL AND researcher_id NOT IN (SELECT researcher_id FROM researcher WHERE researcher_id IS NOT NULL)
  UNION ALL SELECT 'evaluation.project_id' AS relation, evaluation_id AS row_id, project_id AS missing_id FROM evaluation WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM project WHERE project_id IS NOT NULL)
  UNION ALL SELECT 'report.researcher_id' AS relation, report_id AS row_id, researcher_id AS missing_id FROM report WHERE researcher_id IS NOT NULL AND researcher_id NOT IN (SELECT researcher_id FROM researcher WHERE researcher_id IS NOT NULL)
  UNION ALL SELECT 'report.project_id' AS relation, report_id AS row_id, project_id AS missing_id FROM report WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM project WHERE project_id IS NOT NULL)
  UNION ALL SELECT 'researcher_project.researcher_id' AS relation, researcher_id AS row_id, researcher_id AS missing_id FROM researcher_project WHERE researcher_id IS NOT NULL AND researcher_id NOT IN (SELECT researcher_id FROM researcher WHERE researcher_id IS NOT NULL)
  UNION ALL SELECT 'researcher_project.project_id' AS relation, researcher_id AS row_id, project_id AS missing_id FROM researcher_project WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM project WHERE project_id IS NOT NULL)
  UNION ALL SELECT 'researcher_event.researcher_id' AS relation, researcher_id AS row_id, researcher_id AS missing_id FROM researcher_event WHERE researcher_id IS NOT NULL AND researcher_id NOT IN (SELECT researcher_id FROM researcher WHERE researcher_id IS NOT NULL)
  UNION ALL SELECT 'researcher_event.event_id' AS relation, researcher_id AS row_id, event_id AS missing_id FROM researcher_event WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM sci_event WHERE event_id IS NOT NULL)
  UNION ALL SELECT 'researcher.lab_ids', researcher_id, e FROM (SELECT researcher_id, unnest(lab_ids) AS e FROM researcher) WHERE e IS NOT NULL AND e NOT IN (SELECT lab_id FROM lab WHERE lab_id IS NOT NULL)
  UNION ALL SELECT 'publication.author_ids', publication_id, e FROM (SELECT publication_id, unnest(author_ids) AS e FROM publication) WHERE e IS NOT NULL AND e NOT IN (SELECT researcher_id FROM researcher WHERE researcher_id IS NOT NULL)
  UNION ALL SELECT 'project.funder_ids', project_id, e FROM (SELECT project_id, unnest(funder_ids) AS e FROM project) WHERE e IS NOT NULL AND e NOT IN (SELECT funder_id FROM funder WHERE funder_id IS NOT NULL)
)
