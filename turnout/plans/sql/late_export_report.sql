-- Per feed: rows with a valid match date, rows exported at least 60 days after it, and the largest lag in days.
WITH d AS (
  SELECT feed_id,
         CASE WHEN regexp_full_match(regexp_replace(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS DATE) END AS match_date,
         CAST(exported_at AS DATE) AS exported_on
  FROM raw_fixtures)
SELECT feed_id, count(*) AS dated_rows,
       CAST(count_if(date_diff('day', match_date, exported_on) >= 60) AS BIGINT) AS late_rows,
       max(date_diff('day', match_date, exported_on)) AS max_lag_days
FROM d WHERE match_date IS NOT NULL GROUP BY feed_id
