-- Person ids and course codes listed more than once, and whether their copies differ.
WITH f AS (
  SELECT upper(trim(FacultyID, ' ')) AS key_value, count(*) AS n FROM faculty GROUP BY 1 HAVING count(*) > 1
), fd AS (
  SELECT upper(trim(FacultyID, ' ')) AS key_value, count(*) AS d FROM (SELECT DISTINCT * FROM faculty) GROUP BY 1
), c AS (
  SELECT upper(trim(CourseCode, ' ')) AS key_value, count(*) AS n FROM courses GROUP BY 1 HAVING count(*) > 1
), cd AS (
  SELECT upper(trim(CourseCode, ' ')) AS key_value, count(*) AS d FROM (SELECT DISTINCT * FROM courses) GROUP BY 1
)
SELECT 'faculty' AS table_name, f.key_value, CAST(f.n AS BIGINT) AS rows, CAST(fd.d AS BIGINT) AS distinct_rows,
       fd.d > 1 AS conflicting
FROM f JOIN fd ON f.key_value = fd.key_value
UNION ALL
SELECT 'courses', c.key_value, CAST(c.n AS BIGINT), CAST(cd.d AS BIGINT), cd.d > 1
FROM c JOIN cd ON c.key_value = cd.key_value
