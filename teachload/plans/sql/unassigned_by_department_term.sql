-- Missing and invalid person references by the course's department (each distinct one) and term.
WITH a AS (
  SELECT x.*,
         CASE WHEN x.FacultyID IS NULL OR trim(x.FacultyID, ' ') = '' THEN 'Missing'
              WHEN EXISTS (SELECT 1 FROM faculty f WHERE upper(trim(f.FacultyID, ' ')) = upper(trim(x.FacultyID, ' ')))
              THEN 'Known' ELSE 'Invalid' END AS ref
  FROM assignments x
), cd AS (
  SELECT DISTINCT upper(trim(CourseCode, ' ')) AS ck,
         CASE WHEN trim(Department, ' ') <> '' THEN upper(trim(Department, ' ')) END AS CourseDept
  FROM courses
)
SELECT cd.CourseDept, a.Term,
       count(*) FILTER (WHERE a.ref = 'Missing') AS missing,
       count(*) FILTER (WHERE a.ref = 'Invalid') AS invalid,
       count(*) AS unassigned
FROM a LEFT JOIN cd ON upper(trim(a.CourseCode, ' ')) = cd.ck
WHERE a.ref <> 'Known'
GROUP BY cd.CourseDept, a.Term
