-- Gap-free chronological ids for rows with attendance text and a valid date.
WITH k AS (SELECT feed_id, line_no, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS DATE) END AS match_date, time FROM raw_fixtures WHERE NOT (attendance IS NULL OR regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = ''))
SELECT row_number() OVER (ORDER BY match_date, time NULLS LAST, feed_id, line_no) AS match_id,
       feed_id, line_no, match_date, time
FROM k WHERE match_date IS NOT NULL
