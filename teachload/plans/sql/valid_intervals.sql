-- Rows usable for overlap checks: a person id and a non-empty date range.
SELECT SectionID, FacultyID, StartDate, EndDate FROM assignments
WHERE FacultyID IS NOT NULL AND trim(FacultyID, ' ') <> ''
  AND StartDate IS NOT NULL AND EndDate IS NOT NULL AND StartDate < EndDate
