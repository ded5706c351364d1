-- Findings per detection date and rule, with those still open.
SELECT CAST(DetectedOn AS DATE) AS run_date, RuleName, count(*) AS issues,
       count(*) FILTER (WHERE Status = 'Open') AS open_issues
FROM issue_log GROUP BY 1, 2
