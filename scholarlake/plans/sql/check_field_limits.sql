SELECT DISTINCT * FROM (
  SELECT 'funder' AS table_name, 'funder_name' AS column_name, funder_id AS row_id, CAST(length(funder_name) AS INTEGER) AS char_length FROM funder WHERE length(funder_name) > 255
  UNION ALL SELECT 'funder' AS table_name, 'funder_type' AS column_name, funder_id AS row_id, CAST(length(funder_type) AS INTEGER) AS char_length FROM funder WHERE length(funder_type) > 100
  UNION ALL SELECT 'funder' AS table_name, 'active' AS column_name, funder_id AS row_id, CAST(length(active) AS INTEGER) AS char_length FROM funder WHERE length(active) > 1
  UNION ALL SELECT 'lab' AS table_name, 'lab_name' AS column_name, lab_id AS row_id, CAST(length(lab_name) AS INTEGER) AS char_length FROM lab WHERE length(lab_name) > 255
  UNION ALL SELECT 'lab' AS table_name, 'university' AS column_name, lab_id AS row_id, CAST(length(university) AS INTEGER) AS char_length FROM lab WHERE length(university) > 255
  UNION ALL SELECT 'lab' AS table_name, 'area' AS column_name, lab_id AS row_id, CAST(length(area) AS INTEGER) AS char_length FROM lab WHERE length(area) > 255
  UNION ALL SELECT 'lab' AS table_name, 'active' AS column_name, lab_id AS row_id, CAST(length(active) AS INTEGER) AS char_length FROM lab WHERE length(active) > 1
  UNION ALL SELECT 'equipment' AS table_name, 'equipment_name' AS column_name, equipment_id AS row_id, CAST(length(equipment_name) AS INTEGER) AS char_length FROM equipment WHERE length(equipment_name) > 255
  UNION ALL SELECT 'equipment' AS table_name, 'availability' AS column_name, equipment_id AS row_id, CAST(length(availability) AS INTEGER) AS char_length FROM equipment WHERE length(availability) > 50
  UNION ALL SELECT 'equipment' AS table_name, 'active' AS column_name, equipment_id AS row_id, CAST(length(active) AS INTEGER) AS char_length FROM equipment WHERE length(active) > 1
  UNION ALL SELECT 'project' AS table_name, 'project_name' AS column_name, project_id AS row_id, CAST(length(project_name) AS INTEGER) AS char_length FROM project WHERE length(project_name) > 255
  UNION ALL SELECT 'project' AS table_name, 'status' AS column_name, project_id AS row_id, CAST(length(status) AS INTEGER) AS char_length FROM project WHERE length(status) > 1
  UNION ALL SELECT 'project' AS table_name, 'active' AS column_name, project_id AS row_id, CAST(length(active) AS INTEGER) AS char_length FROM project WHERE length(active) > 1
  UNION ALL SELECT 'researcher' AS table_name, 'researcher_name' AS column_name, researcher_id AS row_id, CAST(length(researcher_name) AS INTEGER) AS char_length FROM researcher WHERE length(researcher_name) > 255
  UNION ALL SELECT 'researcher' AS table_name, 'email' AS column_name, researcher_id AS row_id, CAST(length(email) AS INTEGER) AS char_length FROM researcher WHERE length(email) > 255
  UNION ALL SELECT 'researcher' AS table_name, 'degree' AS column_name, researcher_id AS row_id, CAST(length(degree) AS INTEGER) AS char_length FROM researcher WHERE length(degree) > 100
  UNION ALL SELECT 'researcher' AS table_name, 'scholarship_type' AS column_name, researcher_id AS row_id, CAST(length(scholarship_type) AS INTEGER) AS char_length FROM researcher WHERE length(scholarship_type) > 100
  UNION ALL SELECT 'researcher' AS table_name, 'active' AS column_name, researcher_id AS row_id, CAST(length(active) AS INTEGER) AS char_length FROM researcher WHERE length(active) > 1
  UNION ALL SELECT 'sci_event' AS table_name, 'event_name' AS column_name, event_id AS row_id, CAST(length(event_name) AS INTEGER) AS char_length FROM sci_event WHERE length(event_name) > 255
  UNION ALL SELECT 'sci_event' AS table_name, 'venue' AS column_name, event_id AS row_id, CAST(length(venue) AS INTEGER) AS char_length FROM sci_event WHERE length(venue) > 255
  UNION ALL SELECT 'sci_event' AS table_name, 'event_type' AS column_name, event_id AS row_id, CAST(length(event_type) AS INTEGER) AS char_length FROM sci_event WHERE length(event_type) > 100
  UNION ALL SELECT 'publication' AS table_name, 'title' AS column_name, publication_id AS row_id, CAST(length(title) AS INTEGER) AS char_length FROM publication WHERE length(title) > 500
  UNION ALL SELECT 'publication' AS table_name, 'publisher' AS column_name, publication_id AS row_id, CAST(length(publisher) AS INTEGER) AS char_length FROM publication WHERE length(publisher) > 255
  UNION ALL SELECT 'publication' AS table_name, 'category' AS column_name, publication_id AS row_id, CAST(length(category) AS INTEGER) AS char_length FROM publication WHERE length(category) > 100
)
