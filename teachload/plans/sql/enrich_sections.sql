-- Each section with every matching person and course row and both raw departments.
SELECT a.SectionID, a.FacultyID, a.CourseCode, f.Department AS FacultyDept, c.Department AS CourseDept
FROM assignments a
JOIN faculty f ON upper(trim(a.FacultyID, ' ')) = upper(trim(f.FacultyID, ' '))
JOIN courses c ON upper(trim(a.CourseCode, ' ')) = upper(trim(c.CourseCode, ' '))
