-- Per rule: reviewed issues, issues closed by their latest valid review, days from detection to closing.
WITH v AS (
  SELECT IssueID, ReviewedOn, lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) AS s
  FROM issue_reviews
  WHERE lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) IN ('closed', 'open')
), last AS (
  SELECT IssueID, max(ReviewedOn) AS t FROM v GROUP BY IssueID
), decided AS (
  SELECT v.IssueID, last.t, bool_or(v.s = 'closed') AS closed
  FROM v JOIN last ON v.IssueID = last.IssueID AND v.ReviewedOn = last.t
  GROUP BY v.IssueID, last.t
), d AS (
  SELECT l.RuleName, d.closed, (epoch_us(d.t) - epoch_us(l.DetectedOn)) / 86400000000.0 AS days
  FROM issue_log l JOIN decided d ON l.IssueID = d.IssueID
)
SELECT RuleName, count(*) AS reviewed_issues, count(*) FILTER (WHERE closed) AS closed_issues,
       avg(CASE WHEN closed THEN days END) AS avg_days_to_close,
       max(CASE WHEN closed THEN days END) AS max_days_to_close
FROM d GROUP BY RuleName
