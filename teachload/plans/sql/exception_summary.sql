-- Issue counts by rule, severity and status.
SELECT RuleName, Severity, Status, count(*) AS issues FROM issue_log GROUP BY RuleName, Severity, Status
