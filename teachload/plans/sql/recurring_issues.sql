-- Findings logged more than once, with their first and last detection and open rows.
SELECT RuleName, TableName, RowKey, Details, count(*) AS times, min(DetectedOn) AS first_detected,
       max(DetectedOn) AS last_detected, count(*) FILTER (WHERE Status = 'Open') AS open_rows
FROM issue_log GROUP BY RuleName, TableName, RowKey, Details HAVING count(*) > 1
