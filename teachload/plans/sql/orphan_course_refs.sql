-- Raw course codes used by sections that name no catalogue course, with their section counts.
SELECT a.CourseCode, count(*) AS sections
FROM assignments a
WHERE a.CourseCode IS NOT NULL AND trim(a.CourseCode, ' ') <> ''
  AND NOT EXISTS (SELECT 1 FROM courses c WHERE upper(trim(c.CourseCode, ' ')) = upper(trim(a.CourseCode, ' ')))
GROUP BY a.CourseCode
