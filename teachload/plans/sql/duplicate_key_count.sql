-- Duplicated keys and surplus rows of each keyed table.
WITH k AS (
  SELECT 'assignments' AS t, upper(rtrim(SectionID, ' ')) AS key FROM assignments
  UNION ALL SELECT 'faculty', upper(trim(FacultyID, ' ')) FROM faculty
  UNION ALL SELECT 'courses', upper(trim(CourseCode, ' ')) FROM courses
), g AS (SELECT t, key, count(*) AS n FROM k GROUP BY t, key)
SELECT t AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM g GROUP BY t
