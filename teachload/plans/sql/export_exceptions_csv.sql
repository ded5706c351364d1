-- The open exceptions as they read back from the CSV export.
SELECT IssueID, RuleName, Severity, TableName, RowKey, Details, DetectedOn, Status
FROM issue_log WHERE Status = 'Open'
