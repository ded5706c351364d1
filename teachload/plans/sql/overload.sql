-- People whose summed weekly hours over all terms are strictly above their limit.
-- Keys: upper(rtrim(FacultyID)); every assignment row meets every faculty row of its key.
WITH s AS (
  SELECT upper(rtrim(FacultyID, ' ')) AS k, FacultyID,
         CASE WHEN regexp_matches(regexp_replace(ScheduledHoursPerWeek, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(regexp_replace(ScheduledHoursPerWeek, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS h
  FROM assignments
), f AS (
  SELECT upper(rtrim(FacultyID, ' ')) AS k, MaxLoadHoursPerWeek AS mx FROM faculty
)
SELECT 'Overload' AS RuleName, 'High' AS Severity, 'campus_sections_assignments' AS TableName,
       min(s.FacultyID) AS RowKey,
       concat('Assigned ', CAST(CAST(sum(s.h) AS DECIMAL(20,2)) AS VARCHAR), ' > Maxload ', CAST(f.mx AS VARCHAR)) AS Details
FROM s JOIN f ON s.k = f.k
GROUP BY s.k, f.mx
HAVING sum(s.h) > f.mx
