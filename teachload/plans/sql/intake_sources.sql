-- Rows, distinct raw first-column values and null first-column values of each source.
SELECT 'faculty' AS table_name, count(*) AS rows, count(DISTINCT FacultyID) AS distinct_keys,
       count(*) FILTER (WHERE FacultyID IS NULL) AS null_keys FROM faculty
UNION ALL SELECT 'courses', count(*), count(DISTINCT CourseCode), count(*) FILTER (WHERE CourseCode IS NULL) FROM courses
UNION ALL SELECT 'availability', count(*), count(DISTINCT FacultyID), count(*) FILTER (WHERE FacultyID IS NULL) FROM availability
UNION ALL SELECT 'assignments', count(*), count(DISTINCT SectionID), count(*) FILTER (WHERE SectionID IS NULL) FROM assignments
