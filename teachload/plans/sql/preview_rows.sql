-- The first 20 assignment rows in the order of all columns, nulls first.
SELECT SectionID, FacultyID, CourseCode, Term, MeetingPattern, ScheduledHoursPerWeek, StartDate, EndDate
FROM assignments
ORDER BY SectionID NULLS FIRST, FacultyID NULLS FIRST, CourseCode NULLS FIRST, Term NULLS FIRST,
         MeetingPattern NULLS FIRST, ScheduledHoursPerWeek NULLS FIRST, StartDate NULLS FIRST, EndDate NULLS FIRST
LIMIT 20
