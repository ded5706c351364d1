-- Sections whose start date lies outside their Term's season window (Winter 1-4, Spring 5-8, Fall 9-12).
WITH t AS (
  SELECT SectionID, Term, StartDate,
         regexp_extract(Term, '^(Winter|Spring|Fall) ([0-9]{4})$', 1) AS season,
         TRY_CAST(regexp_extract(Term, '^(Winter|Spring|Fall) ([0-9]{4})$', 2) AS INTEGER) AS yr
  FROM assignments
  WHERE regexp_matches(Term, '^(Winter|Spring|Fall) ([0-9]{4})$') AND StartDate IS NOT NULL
)
SELECT 'TermDateMismatch' AS RuleName, 'Medium' AS Severity, 'campus_sections_assignments' AS TableName,
       SectionID AS RowKey, concat('Term=', Term, '; StartDate=', strftime(StartDate, '%Y-%m-%d')) AS Details
FROM t
WHERE NOT (year(StartDate) = yr AND month(StartDate) BETWEEN
           CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 5 ELSE 9 END AND
           CASE season WHEN 'Winter' THEN 4 WHEN 'Spring' THEN 8 ELSE 12 END)
