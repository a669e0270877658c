, d_funder AS (SELECT *, CASE WHEN funder_id IS NULL OR funder_name IS NULL OR investment IS NULL OR funder_type IS NULL OR active IS NULL THEN 'required' WHEN coalesce(length(funder_name) > 255, false) OR coalesce(length(funder_type) > 100, false) OR coalesce(length(active) > 1, false) THEN 'limit' WHEN funder_id IS NOT NULL AND count(*) OVER (PARTITION BY funder_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM funder)),
d_lab AS (SELECT *, CASE WHEN lab_id IS NULL OR lab_name IS NULL OR university IS NULL OR area IS NULL OR active IS NULL THEN 'required' WHEN coalesce(length(lab_name) > 255, false) OR coalesce(length(university) > 255, false) OR coalesce(length(area) > 255, false) OR coalesce(length(active) > 1, false) THEN 'limit' WHEN lab_id IS NOT NULL AND count(*) OVER (PARTITION BY lab_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM lab)),
d_equipment AS (SELECT *, CASE WHEN equipment_id IS NULL OR equipment_name IS NULL OR availability IS NULL OR active IS NULL OR lab_id IS NULL THEN 'required' WHEN coalesce(length(equipment_name) > 255, false) OR coalesce(length(availability) > 50, false) OR coalesce(length(active) > 1, false) THEN 'limit' WHEN equipment_id IS NOT NULL AND count(*) OVER (PARTITION BY equipment_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM equipment)),
d_project AS (SELECT *, CASE WHEN project_id IS NULL OR project_name IS NULL OR budget IS NULL OR start_date IS NULL OR status IS NULL OR active IS NULL THEN 'required' WHEN coalesce(length(project_name) > 255, false) OR coalesce(length(status) > 1, false) OR coalesce(length(active) > 1, false) THEN 'limit' WHEN project_id IS NOT NULL AND count(*) OVER (PARTITION BY project_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM project)),
raw_researcher AS (SELECT *, CASE WHEN researcher_id IS NULL OR researcher_name IS NULL OR email IS NULL OR degree IS NULL OR workload_hours IS NULL OR active IS NULL THEN 'required' WHEN coalesce(length(researcher_name) > 255, false) OR coalesce(length(email) > 255, false) OR coalesce(length(degree) > 100, false) OR coalesce(length(scholarship_type) > 100, false) OR coalesce(length(active) > 1, false) THEN 'limit' WHEN researcher_id IS NOT NULL AND count(*) OVER (PARTITION BY researcher_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM researcher)),
lowest AS (SELECT email, min(researcher_id) AS lo FROM raw_researcher WHERE reason IS NULL AND email IS NOT NULL GROUP BY email),
d_researcher AS (SELECT r.* REPLACE (coalesce(r.reason, CASE WHEN r.researcher_id > w.lo THEN 'duplicate_email' END) AS reason) FROM raw_researcher r LEFT JOIN lowest w USING (email)),
d_evaluation AS (SELECT *, CASE WHEN evaluation_id IS NULL OR score IS NULL OR evaluated_on IS NULL OR researcher_id IS NULL OR project_id IS NULL THEN 'required' WHEN score NOT BETWEEN 1 AND 5 THEN 'range' WHEN evaluation_id IS NOT NULL AND count(*) OVER (PARTITION BY evaluation_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM evaluation)),
d_report AS (SELECT *, CASE WHEN report_id IS NULL OR body IS NULL OR progress IS NULL OR submitted_on IS NULL OR researcher_id IS NULL OR project_id IS NULL THEN 'required' WHEN report_id IS NOT NULL AND count(*) OVER (PARTITION BY report_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM report)),
d_sci_event AS (SELECT *, CASE WHEN event_id IS NULL OR event_name IS NULL OR venue IS NULL OR event_date IS NULL OR event_type IS NULL OR event_hours IS NULL THEN 'required' WHEN coalesce(length(event_name) > 255, false) OR coalesce(length(venue) > 255, false) OR coalesce(length(event_type) > 100, false) THEN 'limit' WHEN event_id IS NOT NULL AND count(*) OVER (PARTITION BY event_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM sci_event)),
d_publication AS (SELECT *, CASE WHEN publication_id IS NULL OR title IS NULL OR category IS NULL OR published_on IS NULL THEN 'required' WHEN coalesce(length(title) > 500, false) OR coalesce(length(publisher) > 255, false) OR coalesce(length(category) > 100, false) THEN 'limit' WHEN publication_id IS NOT NULL AND count(*) OVER (PARTITION BY publication_id) > 1 THEN 'duplicate_key' END AS reason FROM (SELECT DISTINCT * FROM publication)),
g_funder AS (SELECT funder_id AS id FROM d_funder WHERE reason IS NULL),
g_lab AS (SELECT lab_id AS id FROM d_lab WHERE reason IS NULL),
g_project AS (SELECT project_id AS id FROM d_project WHERE reason IS NULL),
g_researcher AS (SELECT researcher_id AS id FROM d_researcher WHERE reason IS NULL),
g_sci_event AS (SELECT event_id AS id FROM d_sci_event WHERE reason IS NULL),
g_publication AS (SELECT publication_id AS id FROM d_publication WHERE reason IS NULL),
o_equipment AS (SELECT equipment_id AS row_id, coalesce(reason, CASE WHEN (lab_id IS NOT NULL AND lab_id NOT IN (SELECT id FROM g_lab)) THEN 'orphan' END) AS reason FROM d_equipment),
o_evaluation AS (SELECT evaluation_id AS row_id, coalesce(reason, CASE WHEN (researcher_id IS NOT NULL AND researcher_id NOT IN (SELECT id FROM g_researcher)) OR (project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM g_project)) THEN 'orphan' END) AS reason FROM d_evaluation),
o_report AS (SELECT report_id AS row_id, coalesce(reason, CASE WHEN (researcher_id IS NOT NULL AND researcher_id NOT IN (SELECT id FROM g_researcher)) OR (project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM g_project)) THEN 'orphan' END) AS reason FROM d_report),
o_researcher_project AS (SELECT researcher_id AS row_id, project_id AS other_id, CASE WHEN researcher_id IS NULL OR project_id IS NULL THEN 'required' WHEN researcher_id NOT IN (SELECT id FROM g_researcher) OR project_id NOT IN (SELECT id FROM g_project) THEN 'orphan' END AS reason FROM (SELECT DISTINCT researcher_id, project_id FROM researcher_project)),
o_researcher_event AS (SELECT researcher_id AS row_id, event_id AS other_id, CASE WHEN researcher_id IS NULL OR event_id IS NULL THEN 'required' WHEN researcher_id NOT IN (SELECT id FROM g_researcher) OR event_id NOT IN (SELECT id FROM g_sci_event) THEN 'orphan' END AS reason FROM (SELECT DISTINCT researcher_id, event_id FROM researcher_event)),
o_authorship AS (SELECT row_id, other_id, CASE WHEN row_id NOT IN (SELECT id FROM g_publication) OR other_id NOT IN (SELECT id FROM g_researcher) THEN 'orphan' END AS reason FROM (SELECT DISTINCT publication_id AS row_id, e AS other_id FROM (SELECT publication_id, unnest(author_ids) AS e FROM d_publication) WHERE e IS NOT NULL)),
o_funder_project AS (SELECT row_id, other_id, CASE WHEN row_id NOT IN (SELECT id FROM g_funder) OR other_id NOT IN (SELECT id FROM g_project) THEN 'orphan' END AS reason FROM (SELECT DISTINCT e AS row_id, project_id AS other_id FROM (SELECT project_id, unnest(funder_ids) AS e FROM d_project) WHERE e IS NOT NULL)),
o_researcher_lab AS (SELECT row_id, other_id, CASE WHEN row_id NOT IN (SELECT id FROM g_researcher) OR other_id NOT IN (SELECT id FROM g_lab) THEN 'orphan' END AS reason FROM (SELECT DISTINCT researcher_id AS row_id, e AS other_id FROM (SELECT researcher_id, unnest(lab_ids) AS e FROM d_researcher) WHERE e IS NOT NULL))
SELECT DISTINCT * FROM (
  SELECT 'funder' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM (SELECT funder_id AS row_id, reason FROM d_funder)
  UNION ALL SELECT 'lab' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM (SELECT lab_id AS row_id, reason FROM d_lab)
  UNION ALL SELECT 'equipment' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM o_equipment
  UNION ALL SELECT 'project' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM (SELECT project_id AS row_id, reason FROM d_project)
  UNION ALL SELECT 'researcher' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM (SELECT researcher_id AS row_id, reason FROM d_researcher)
  UNION ALL SELECT 'evaluation' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM o_evaluation
  UNION ALL SELECT 'report' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM o_report
  UNION ALL SELECT 'sci_event' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM (SELECT event_id AS row_id, reason FROM d_sci_event)
  UNION ALL SELECT 'publication' AS table_name, row_id, CAST(NULL AS BIGINT) AS other_id, reason FROM (SELECT publication_id AS row_id, reason FROM d_publication)
  UNION ALL SELECT 'researcher_project', row_id, other_id, reason FROM o_researcher_project
  UNION ALL SELECT 'researcher_event', row_id, other_id, reason FROM o_researcher_event
  UNION ALL SELECT 'authorship', row_id, other_id, reason FROM o_authorship
  UNION ALL SELECT 'funder_project', row_id, other_id, reason FROM o_funder_project
  UNION ALL SELECT 'researcher_lab', row_id, other_id, reason FROM o_researcher_lab
) WHERE reason IS NOT NULL
