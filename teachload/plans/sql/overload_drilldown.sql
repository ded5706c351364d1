-- The assignment rows (once per matching faculty row) of every flagged overload group.
WITH s AS (
  SELECT upper(rtrim(FacultyID, ' ')) AS k, SectionID, FacultyID, Term, ScheduledHoursPerWeek,
         CASE WHEN regexp_matches(regexp_replace(ScheduledHoursPerWeek, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(regexp_replace(ScheduledHoursPerWeek, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS h
  FROM assignments
), f AS (
  SELECT upper(rtrim(FacultyID, ' ')) AS k, MaxLoadHoursPerWeek AS mx FROM faculty
), j AS (
  SELECT s.*, f.mx FROM s JOIN f ON s.k = f.k
), flagged AS (
  SELECT k, mx, min(FacultyID) AS RowKey FROM j GROUP BY k, mx HAVING sum(h) > mx
)
SELECT g.RowKey, j.mx AS MaxLoadHoursPerWeek, j.SectionID, j.FacultyID, j.Term, j.ScheduledHoursPerWeek,
       j.h AS hours
FROM j JOIN flagged g ON j.k = g.k AND j.mx = g.mx
