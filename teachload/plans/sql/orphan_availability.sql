-- Availability rows of null, blank or unknown person ids, counted per raw id.
SELECT a.FacultyID, count(*) AS slots
FROM availability a
WHERE a.FacultyID IS NULL OR trim(a.FacultyID, ' ') = ''
   OR NOT EXISTS (SELECT 1 FROM faculty f WHERE upper(trim(f.FacultyID, ' ')) = upper(trim(a.FacultyID, ' ')))
GROUP BY a.FacultyID
