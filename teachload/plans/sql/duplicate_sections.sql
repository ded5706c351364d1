-- Section ids (upper(rtrim(' '))) occurring more than once; null ids form one group.
SELECT 'DuplicateSection' AS RuleName, 'Medium' AS Severity, 'campus_sections_assignments' AS TableName,
       min(SectionID) AS RowKey, concat('SectionID appears ', CAST(count(*) AS VARCHAR), ' times') AS Details
FROM assignments
GROUP BY upper(rtrim(SectionID, ' '))
HAVING count(*) > 1
