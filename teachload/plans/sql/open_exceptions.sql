-- Every log row whose Status is exactly 'Open', the eight log columns.
SELECT IssueID, RuleName, Severity, TableName, RowKey, Details, DetectedOn, Status
FROM issue_log WHERE Status = 'Open'
