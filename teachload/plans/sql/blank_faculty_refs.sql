-- Assignment rows whose FacultyID is null or empty after removing outer spaces.
SELECT SectionID, FacultyID FROM assignments
WHERE FacultyID IS NULL OR trim(FacultyID, ' ') = ''
