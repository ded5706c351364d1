-- Per person: weekdays, valid slots, weekly hours and invalid rows, exact repeats counted once.
WITH r AS (
  SELECT DISTINCT * FROM availability
), p AS (
  SELECT upper(trim(FacultyID, ' ')) AS faculty_key, FacultyID, Day, AvailableStart, AvailableEnd,
         CASE WHEN lower(regexp_replace(Day, '^\s+|\s+$', '', 'g')) IN ('mon', 'tue', 'wed', 'thu', 'fri')
              THEN lower(regexp_replace(Day, '^\s+|\s+$', '', 'g'))
              WHEN lower(regexp_replace(Day, '^\s+|\s+$', '', 'g')) IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday')
              THEN substr(lower(regexp_replace(Day, '^\s+|\s+$', '', 'g')), 1, 3) END AS d,
         CASE WHEN regexp_matches(regexp_replace(AvailableStart, '^\s+|\s+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$')
              THEN CAST(split_part(regexp_replace(AvailableStart, '^\s+|\s+$', '', 'g'), ':', 1) AS INTEGER) * 60
                   + CAST(split_part(regexp_replace(AvailableStart, '^\s+|\s+$', '', 'g'), ':', 2) AS INTEGER) END AS s,
         CASE WHEN regexp_matches(regexp_replace(AvailableEnd, '^\s+|\s+$', '', 'g'), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$')
              THEN CAST(split_part(regexp_replace(AvailableEnd, '^\s+|\s+$', '', 'g'), ':', 1) AS INTEGER) * 60
                   + CAST(split_part(regexp_replace(AvailableEnd, '^\s+|\s+$', '', 'g'), ':', 2) AS INTEGER) END AS e
  FROM r
), v AS (
  SELECT *, coalesce(d IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND s < e, false) AS ok FROM p
), good AS (
  SELECT faculty_key, d, s, e FROM v WHERE ok
), keys AS (SELECT DISTINCT faculty_key FROM v)
SELECT k.faculty_key,
       (SELECT count(DISTINCT d) FROM good g WHERE g.faculty_key IS NOT DISTINCT FROM k.faculty_key) AS available_days,
       (SELECT count(*) FROM good g WHERE g.faculty_key IS NOT DISTINCT FROM k.faculty_key) AS slots,
       coalesce((SELECT sum(e - s) FROM good g WHERE g.faculty_key IS NOT DISTINCT FROM k.faculty_key) / 60.0, 0.0)
         AS weekly_hours,
       (SELECT count(*) FROM v WHERE NOT ok AND v.faculty_key IS NOT DISTINCT FROM k.faculty_key) AS invalid_slots
FROM keys k
