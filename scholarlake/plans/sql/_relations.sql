-- Shared relations of the query statements (DuckDB dialect). Every query file
-- in this folder is appended to this WITH list: it starts with SELECT, or
-- with a comma and more named relations.
--   ev     one row per evaluation_id
--   memb   distinct memberships naming an existing researcher and project
--   enrol  distinct enrolments naming an existing researcher and event
--   auth   distinct authorships (from author_ids) naming an existing researcher
--   labl   distinct lab links (from lab_ids) naming an existing lab
--   fund   distinct funding links (from funder_ids) naming an existing funder
WITH
ev AS (SELECT DISTINCT evaluation_id, score, evaluated_on, researcher_id, project_id
       FROM evaluation),
memb AS (SELECT DISTINCT researcher_id, project_id FROM researcher_project
         WHERE researcher_id IN (SELECT researcher_id FROM researcher)
           AND project_id IN (SELECT project_id FROM project)),
enrol AS (SELECT DISTINCT researcher_id, event_id FROM researcher_event
          WHERE researcher_id IN (SELECT researcher_id FROM researcher)
            AND event_id IN (SELECT event_id FROM sci_event)),
auth AS (SELECT DISTINCT publication_id, researcher_id
         FROM (SELECT publication_id, unnest(author_ids) AS researcher_id FROM publication)
         WHERE researcher_id IN (SELECT researcher_id FROM researcher)),
labl AS (SELECT DISTINCT researcher_id, lab_id
         FROM (SELECT researcher_id, unnest(lab_ids) AS lab_id FROM researcher)
         WHERE lab_id IN (SELECT lab_id FROM lab)),
fund AS (SELECT DISTINCT funder_id, project_id
         FROM (SELECT project_id, unnest(funder_ids) AS funder_id FROM project)
         WHERE funder_id IN (SELECT funder_id FROM funder))
