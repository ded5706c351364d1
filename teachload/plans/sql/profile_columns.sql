-- Type, rows, nulls, blanks and distinct values of every column of the source and log tables.
SELECT 'faculty' AS table_name, 'FacultyID' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE FacultyID IS NULL) AS nulls, count(*) FILTER (WHERE trim(FacultyID, ' ') = '') AS blanks,
       count(DISTINCT FacultyID) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'FirstName' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE FirstName IS NULL) AS nulls, count(*) FILTER (WHERE trim(FirstName, ' ') = '') AS blanks,
       count(DISTINCT FirstName) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'LastName' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE LastName IS NULL) AS nulls, count(*) FILTER (WHERE trim(LastName, ' ') = '') AS blanks,
       count(DISTINCT LastName) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'FullName' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE FullName IS NULL) AS nulls, count(*) FILTER (WHERE trim(FullName, ' ') = '') AS blanks,
       count(DISTINCT FullName) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'Department' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Department IS NULL) AS nulls, count(*) FILTER (WHERE trim(Department, ' ') = '') AS blanks,
       count(DISTINCT Department) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'Rank' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Rank IS NULL) AS nulls, count(*) FILTER (WHERE trim(Rank, ' ') = '') AS blanks,
       count(DISTINCT Rank) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'EmployeeType' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE EmployeeType IS NULL) AS nulls, count(*) FILTER (WHERE trim(EmployeeType, ' ') = '') AS blanks,
       count(DISTINCT EmployeeType) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'Campus' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Campus IS NULL) AS nulls, count(*) FILTER (WHERE trim(Campus, ' ') = '') AS blanks,
       count(DISTINCT Campus) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'MaxLoadHoursPerWeek' AS column_name, 'int' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE MaxLoadHoursPerWeek IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT MaxLoadHoursPerWeek) AS distinct_values FROM faculty
UNION ALL
SELECT 'faculty' AS table_name, 'Email' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Email IS NULL) AS nulls, count(*) FILTER (WHERE trim(Email, ' ') = '') AS blanks,
       count(DISTINCT Email) AS distinct_values FROM faculty
UNION ALL
SELECT 'courses' AS table_name, 'CourseCode' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE CourseCode IS NULL) AS nulls, count(*) FILTER (WHERE trim(CourseCode, ' ') = '') AS blanks,
       count(DISTINCT CourseCode) AS distinct_values FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'CourseName' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE CourseName IS NULL) AS nulls, count(*) FILTER (WHERE trim(CourseName, ' ') = '') AS blanks,
       count(DISTINCT CourseName) AS distinct_values FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'Department' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Department IS NULL) AS nulls, count(*) FILTER (WHERE trim(Department, ' ') = '') AS blanks,
       count(DISTINCT Department) AS distinct_values FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'Credits' AS column_name, 'int' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Credits IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT Credits) AS distinct_values FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'ContactHoursPerWeek' AS column_name, 'int' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE ContactHoursPerWeek IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT ContactHoursPerWeek) AS distinct_values FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'Term' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Term IS NULL) AS nulls, count(*) FILTER (WHERE trim(Term, ' ') = '') AS blanks,
       count(DISTINCT Term) AS distinct_values FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'DeliveryMode' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE DeliveryMode IS NULL) AS nulls, count(*) FILTER (WHERE trim(DeliveryMode, ' ') = '') AS blanks,
       count(DISTINCT DeliveryMode) AS distinct_values FROM courses
UNION ALL
SELECT 'availability' AS table_name, 'FacultyID' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE FacultyID IS NULL) AS nulls, count(*) FILTER (WHERE trim(FacultyID, ' ') = '') AS blanks,
       count(DISTINCT FacultyID) AS distinct_values FROM availability
UNION ALL
SELECT 'availability' AS table_name, 'Day' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Day IS NULL) AS nulls, count(*) FILTER (WHERE trim(Day, ' ') = '') AS blanks,
       count(DISTINCT Day) AS distinct_values FROM availability
UNION ALL
SELECT 'availability' AS table_name, 'AvailableStart' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE AvailableStart IS NULL) AS nulls, count(*) FILTER (WHERE trim(AvailableStart, ' ') = '') AS blanks,
       count(DISTINCT AvailableStart) AS distinct_values FROM availability
UNION ALL
SELECT 'availability' AS table_name, 'AvailableEnd' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE AvailableEnd IS NULL) AS nulls, count(*) FILTER (WHERE trim(AvailableEnd, ' ') = '') AS blanks,
       count(DISTINCT AvailableEnd) AS distinct_values FROM availability
UNION ALL
SELECT 'assignments' AS table_name, 'SectionID' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE SectionID IS NULL) AS nulls, count(*) FILTER (WHERE trim(SectionID, ' ') = '') AS blanks,
       count(DISTINCT SectionID) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'FacultyID' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE FacultyID IS NULL) AS nulls, count(*) FILTER (WHERE trim(FacultyID, ' ') = '') AS blanks,
       count(DISTINCT FacultyID) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'CourseCode' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE CourseCode IS NULL) AS nulls, count(*) FILTER (WHERE trim(CourseCode, ' ') = '') AS blanks,
       count(DISTINCT CourseCode) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'Term' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Term IS NULL) AS nulls, count(*) FILTER (WHERE trim(Term, ' ') = '') AS blanks,
       count(DISTINCT Term) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'MeetingPattern' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE MeetingPattern IS NULL) AS nulls, count(*) FILTER (WHERE trim(MeetingPattern, ' ') = '') AS blanks,
       count(DISTINCT MeetingPattern) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'ScheduledHoursPerWeek' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE ScheduledHoursPerWeek IS NULL) AS nulls, count(*) FILTER (WHERE trim(ScheduledHoursPerWeek, ' ') = '') AS blanks,
       count(DISTINCT ScheduledHoursPerWeek) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'StartDate' AS column_name, 'date' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE StartDate IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT StartDate) AS distinct_values FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'EndDate' AS column_name, 'date' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE EndDate IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT EndDate) AS distinct_values FROM assignments
UNION ALL
SELECT 'issue_log' AS table_name, 'IssueID' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE IssueID IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT IssueID) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'RuleName' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE RuleName IS NULL) AS nulls, count(*) FILTER (WHERE trim(RuleName, ' ') = '') AS blanks,
       count(DISTINCT RuleName) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'Severity' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Severity IS NULL) AS nulls, count(*) FILTER (WHERE trim(Severity, ' ') = '') AS blanks,
       count(DISTINCT Severity) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'TableName' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE TableName IS NULL) AS nulls, count(*) FILTER (WHERE trim(TableName, ' ') = '') AS blanks,
       count(DISTINCT TableName) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'RowKey' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE RowKey IS NULL) AS nulls, count(*) FILTER (WHERE trim(RowKey, ' ') = '') AS blanks,
       count(DISTINCT RowKey) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'Details' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Details IS NULL) AS nulls, count(*) FILTER (WHERE trim(Details, ' ') = '') AS blanks,
       count(DISTINCT Details) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'DetectedOn' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE DetectedOn IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT DetectedOn) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_log' AS table_name, 'Status' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Status IS NULL) AS nulls, count(*) FILTER (WHERE trim(Status, ' ') = '') AS blanks,
       count(DISTINCT Status) AS distinct_values FROM issue_log
UNION ALL
SELECT 'issue_reviews' AS table_name, 'IssueID' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE IssueID IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT IssueID) AS distinct_values FROM issue_reviews
UNION ALL
SELECT 'issue_reviews' AS table_name, 'Status' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Status IS NULL) AS nulls, count(*) FILTER (WHERE trim(Status, ' ') = '') AS blanks,
       count(DISTINCT Status) AS distinct_values FROM issue_reviews
UNION ALL
SELECT 'issue_reviews' AS table_name, 'ReviewedOn' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE ReviewedOn IS NULL) AS nulls, 0 AS blanks,
       count(DISTINCT ReviewedOn) AS distinct_values FROM issue_reviews
UNION ALL
SELECT 'issue_reviews' AS table_name, 'ReviewedBy' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE ReviewedBy IS NULL) AS nulls, count(*) FILTER (WHERE trim(ReviewedBy, ' ') = '') AS blanks,
       count(DISTINCT ReviewedBy) AS distinct_values FROM issue_reviews
UNION ALL
SELECT 'issue_reviews' AS table_name, 'Comment' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Comment IS NULL) AS nulls, count(*) FILTER (WHERE trim(Comment, ' ') = '') AS blanks,
       count(DISTINCT Comment) AS distinct_values FROM issue_reviews
UNION ALL
SELECT 'allowed_dept_pairs' AS table_name, 'FacultyDepartment' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE FacultyDepartment IS NULL) AS nulls, count(*) FILTER (WHERE trim(FacultyDepartment, ' ') = '') AS blanks,
       count(DISTINCT FacultyDepartment) AS distinct_values FROM allowed_dept_pairs
UNION ALL
SELECT 'allowed_dept_pairs' AS table_name, 'CourseDepartment' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE CourseDepartment IS NULL) AS nulls, count(*) FILTER (WHERE trim(CourseDepartment, ' ') = '') AS blanks,
       count(DISTINCT CourseDepartment) AS distinct_values FROM allowed_dept_pairs
UNION ALL
SELECT 'allowed_dept_pairs' AS table_name, 'Reason' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE Reason IS NULL) AS nulls, count(*) FILTER (WHERE trim(Reason, ' ') = '') AS blanks,
       count(DISTINCT Reason) AS distinct_values FROM allowed_dept_pairs
