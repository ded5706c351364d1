-- Sections whose hours are unreadable, null, at most 0 or above 40.
WITH s AS (
  SELECT SectionID, ScheduledHoursPerWeek,
         CASE WHEN regexp_matches(regexp_replace(ScheduledHoursPerWeek, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(regexp_replace(ScheduledHoursPerWeek, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS h
  FROM assignments
)
SELECT 'BadHours' AS RuleName, 'Medium' AS Severity, 'campus_sections_assignments' AS TableName,
       SectionID AS RowKey, concat('Bad hours: ', ScheduledHoursPerWeek) AS Details
FROM s WHERE h IS NULL OR h <= 0 OR h > 40
