-- Reviews naming no logged issue or carrying an unknown status, once per distinct row and reason.
WITH r AS (SELECT DISTINCT * FROM issue_reviews)
SELECT IssueID, Status, ReviewedOn, ReviewedBy, 'unknown issue' AS reason FROM r
WHERE NOT EXISTS (SELECT 1 FROM issue_log l WHERE l.IssueID = r.IssueID)
UNION ALL
SELECT IssueID, Status, ReviewedOn, ReviewedBy, 'unknown status' FROM r
WHERE Status IS NULL OR lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) NOT IN ('closed', 'open')
