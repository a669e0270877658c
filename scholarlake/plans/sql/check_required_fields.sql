SELECT DISTINCT * FROM (
  SELECT 'funder' AS table_name, 'funder_id' AS column_name, funder_id AS row_id FROM funder WHERE funder_id IS NULL
  UNION ALL SELECT 'funder' AS table_name, 'funder_name' AS column_name, funder_id AS row_id FROM funder WHERE funder_name IS NULL
  UNION ALL SELECT 'funder' AS table_name, 'investment' AS column_name, funder_id AS row_id FROM funder WHERE investment IS NULL
  UNION ALL SELECT 'funder' AS table_name, 'funder_type' AS column_name, funder_id AS row_id FROM funder WHERE funder_type IS NULL
  UNION ALL SELECT 'funder' AS table_name, 'active' AS column_name, funder_id AS row_id FROM funder WHERE active IS NULL
  UNION ALL SELECT 'lab' AS table_name, 'lab_id' AS column_name, lab_id AS row_id FROM lab WHERE lab_id IS NULL
  UNION ALL SELECT 'lab' AS table_name, 'lab_name' AS column_name, lab_id AS row_id FROM lab WHERE lab_name IS NULL
  UNION ALL SELECT 'lab' AS table_name, 'university' AS column_name, lab_id AS row_id FROM lab WHERE university IS NULL
  UNION ALL SELECT 'lab' AS table_name, 'area' AS column_name, lab_id AS row_id FROM lab WHERE area IS NULL
  UNION ALL SELECT 'lab' AS table_name, 'active' AS column_name, lab_id AS row_id FROM lab WHERE active IS NULL
  UNION ALL SELECT 'equipment' AS table_name, 'equipment_id' AS column_name, equipment_id AS row_id FROM equipment WHERE equipment_id IS NULL
  UNION ALL SELECT 'equipment' AS table_name, 'equipment_name' AS column_name, equipment_id AS row_id FROM equipment WHERE equipment_name IS NULL
  UNION ALL SELECT 'equipment' AS table_name, 'availability' AS column_name, equipment_id AS row_id FROM equipment WHERE availability IS NULL
  UNION ALL SELECT 'equipment' AS table_name, 'active' AS column_name, equipment_id AS row_id FROM equipment WHERE active IS NULL
  UNION ALL SELECT 'equipment' AS table_name, 'lab_id' AS column_name, equipment_id AS row_id FROM equipment WHERE lab_id IS NULL
  UNION ALL SELECT 'project' AS table_name, 'project_id' AS column_name, project_id AS row_id FROM project WHERE project_id IS NULL
  UNION ALL SELECT 'project' AS table_name, 'project_name' AS column_name, project_id AS row_id FROM project WHERE project_name IS NULL
  UNION ALL SELECT 'project' AS table_name, 'budget' AS column_name, project_id AS row_id FROM project WHERE budget IS NULL
  UNION ALL SELECT 'project' AS table_name, 'start_date' AS column_name, project_id AS row_id FROM project WHERE start_date IS NULL
  UNION ALL SELECT 'project' AS table_name, 'status' AS column_name, project_id AS row_id FROM project WHERE status IS NULL
  UNION ALL SELECT 'project' AS table_name, 'active' AS column_name, project_id AS row_id FROM project WHERE active IS NULL
  UNION ALL SELECT 'researcher' AS table_name, 'researcher_id' AS column_name, researcher_id AS row_id FROM researcher WHERE researcher_id IS NULL
  UNION ALL SELECT 'researcher' AS table_name, 'researcher_name' AS column_name, researcher_id AS row_id FROM researcher WHERE researcher_name IS NULL
  UNION ALL SELECT 'researcher' AS table_name, 'email' AS column_name, researcher_id AS row_id FROM researcher WHERE email IS NULL
  UNION ALL SELECT 'researcher' AS table_name, 'degree' AS column_name, researcher_id AS row_id FROM researcher WHERE degree IS NULL
  UNION ALL SELECT 'researcher' AS table_name, 'workload_hours' AS column_name, researcher_id AS row_id FROM researcher WHERE workload_hours IS NULL
  UNION ALL SELECT 'researcher' AS table_name, 'active' AS column_name, researcher_id AS row_id FROM researcher WHERE active IS NULL
  UNION ALL SELECT 'evaluation' AS table_name, 'evaluation_id' AS column_name, evaluation_id AS row_id FROM evaluation WHERE evaluation_id IS NULL
  UNION ALL SELECT 'evaluation' AS table_name, 'score' AS column_name, evaluation_id AS row_id FROM evaluation WHERE score IS NULL
  UNION ALL SELECT 'evaluation' AS table_name, 'evaluated_on' AS column_name, evaluation_id AS row_id FROM evaluation WHERE evaluated_on IS NULL
  UNION ALL SELECT 'evaluation' AS table_name, 'researcher_id' AS column_name, evaluation_id AS row_id FROM evaluation WHERE researcher_id IS NULL
  UNION ALL SELECT 'evaluation' AS table_name, 'project_id' AS column_name, evaluation_id AS row_id FROM evaluation WHERE project_id IS NULL
  UNION ALL SELECT 'report' AS table_name, 'report_id' AS column_name, report_id AS row_id FROM report WHERE report_id IS NULL
  UNION ALL SELECT 'report' AS table_name, 'body' AS column_name, report_id AS row_id FROM report WHERE body IS NULL
  UNION ALL SELECT 'report' AS table_name, 'progress' AS column_name, report_id AS row_id FROM report WHERE progress IS NULL
  UNION ALL SELECT 'report' AS table_name, 'submitted_on' AS column_name, report_id AS row_id FROM report WHERE submitted_on IS NULL
  UNION ALL SELECT 'report' AS table_name, 'researcher_id' AS column_name, report_id AS row_id FROM report WHERE researcher_id IS NULL
  UNION ALL SELECT 'report' AS table_name, 'project_id' AS column_name, report_id AS row_id FROM report WHERE project_id IS NULL
  UNION ALL SELECT 'sci_event' AS table_name, 'event_id' AS column_name, event_id AS row_id FROM sci_event WHERE event_id IS NULL
  UNION ALL SELECT 'sci_event' AS table_name, 'event_name' AS column_name, event_id AS row_id FROM sci_event WHERE event_name IS NULL
  UNION ALL SELECT 'sci_event' AS table_name, 'venue' AS column_name, event_id AS row_id FROM sci_event WHERE venue IS NULL
  UNION ALL SELECT 'sci_event' AS table_name, 'event_date' AS column_name, event_id AS row_id FROM sci_event WHERE event_date IS NULL
  UNION ALL SELECT 'sci_event' AS table_name, 'event_type' AS column_name, event_id AS row_id FROM sci_event WHERE event_type IS NULL
  UNION ALL SELECT 'sci_event' AS table_name, 'event_hours' AS column_name, event_id AS row_id FROM sci_event WHERE event_hours IS NULL
  UNION ALL SELECT 'publication' AS table_name, 'publication_id' AS column_name, publication_id AS row_id FROM publication WHERE publication_id IS NULL
  UNION ALL SELECT 'publication' AS table_name, 'title' AS column_name, publication_id AS row_id FROM publication WHERE title IS NULL
  UNION ALL SELECT 'publication' AS table_name, 'category' AS column_name, publication_id AS row_id FROM publication WHERE category IS NULL
  UNION ALL SELECT 'publication' AS table_name, 'published_on' AS column_name, publication_id AS row_id FROM publication WHERE published_on IS NULL
  UNION ALL SELECT 'researcher_project' AS table_name, 'researcher_id' AS column_name, researcher_id AS row_id FROM researcher_project WHERE researcher_id IS NULL
  UNION ALL SELECT 'researcher_project' AS table_name, 'project_id' AS column_name, researcher_id AS row_id FROM researcher_project WHERE project_id IS NULL
  UNION ALL SELECT 'researcher_event' AS table_name, 'researcher_id' AS column_name, researcher_id AS row_id FROM researcher_event WHERE researcher_id IS NULL
  UNION ALL SELECT 'researcher_event' AS table_name, 'event_id' AS column_name, researcher_id AS row_id FROM researcher_event WHERE event_id IS NULL
)
