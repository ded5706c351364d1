-- Open issues per department reached through the finding's person, and rule.
WITH o AS (SELECT * FROM issue_log WHERE Status = 'Open'),
people AS (
  SELECT IssueID, upper(trim(RowKey, ' ')) AS pk FROM o WHERE RuleName = 'Overload'
  UNION ALL
  SELECT o.IssueID, upper(trim(a.FacultyID, ' '))
  FROM o JOIN assignments a
    ON upper(rtrim(a.SectionID, ' ')) = upper(rtrim(CASE WHEN o.RuleName = 'TimeOverlap'
                                                    THEN split_part(o.RowKey, '|', 1) ELSE o.RowKey END, ' '))
  WHERE o.RuleName IN ('DepartmentMismatch', 'DuplicateSection', 'BadHours', 'TimeOverlap')
), reached AS (
  SELECT DISTINCT p.IssueID,
         CASE WHEN trim(f.Department, ' ') <> '' THEN upper(trim(f.Department, ' ')) END AS Department
  FROM people p JOIN faculty f ON upper(trim(f.FacultyID, ' ')) = p.pk
), pairs AS (
  SELECT IssueID, Department FROM reached
  UNION ALL
  SELECT IssueID, NULL FROM o WHERE IssueID NOT IN (SELECT IssueID FROM reached)
)
SELECT pairs.Department, o.RuleName, count(*) AS open_issues
FROM pairs JOIN o ON pairs.IssueID = o.IssueID
GROUP BY pairs.Department, o.RuleName
