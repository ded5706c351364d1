-- The emptied log: no rows, the eight log columns.
SELECT IssueID, RuleName, Severity, TableName, RowKey, Details, DetectedOn, Status FROM issue_log WHERE false
