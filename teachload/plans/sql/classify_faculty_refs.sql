-- Every assignment row's person reference labelled Missing, Known or Invalid.
SELECT a.SectionID, a.FacultyID,
       CASE WHEN a.FacultyID IS NULL OR trim(a.FacultyID, ' ') = '' THEN 'Missing'
            WHEN EXISTS (SELECT 1 FROM faculty f WHERE upper(trim(f.FacultyID, ' ')) = upper(trim(a.FacultyID, ' ')))
            THEN 'Known' ELSE 'Invalid' END AS reference
FROM assignments a
