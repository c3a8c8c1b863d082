-- The first five raw rows of each feed in line order.
SELECT feed_id, line_no, round, date, home, away, attendance, venue FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY line_no) AS rn FROM raw_fixtures)
WHERE rn <= 5
