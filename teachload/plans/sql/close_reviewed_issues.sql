-- The log with each reviewed issue set to its latest valid review's status ('Closed' wins ties).
WITH v AS (
  SELECT IssueID, ReviewedOn, lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) AS s
  FROM issue_reviews
  WHERE lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) IN ('closed', 'open')
), last AS (
  SELECT IssueID, max(ReviewedOn) AS t FROM v GROUP BY IssueID
), decided AS (
  SELECT v.IssueID, CASE WHEN bool_or(v.s = 'closed') THEN 'Closed' ELSE 'Open' END AS st
  FROM v JOIN last ON v.IssueID = last.IssueID AND v.ReviewedOn = last.t
  GROUP BY v.IssueID
)
SELECT l.IssueID, l.RuleName, l.Severity, l.TableName, l.RowKey, l.Details, l.DetectedOn,
       coalesce(d.st, l.Status) AS Status
FROM issue_log l LEFT JOIN decided d ON l.IssueID = d.IssueID
