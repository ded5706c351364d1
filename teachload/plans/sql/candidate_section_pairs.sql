-- Per person key, rows and ordered row pairs with a.SectionID < b.SectionID (brute force).
WITH r AS (
  SELECT upper(rtrim(FacultyID, ' ')) AS k, SectionID FROM assignments
  WHERE FacultyID IS NOT NULL AND trim(FacultyID, ' ') <> ''
), n AS (SELECT k, count(*) AS sections FROM r GROUP BY k),
p AS (SELECT a.k, count(*) AS pairs FROM r a JOIN r b ON a.k = b.k AND a.SectionID < b.SectionID GROUP BY a.k)
SELECT n.k AS person_key, CAST(n.sections AS BIGINT) AS sections, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs
FROM n LEFT JOIN p ON n.k = p.k
