-- Rows of each stored view, and how many of the latest match versions they cover.
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY loaded_at DESC, attendance DESC NULLS LAST, score DESC NULLS LAST,
               match_date DESC NULLS LAST, phase DESC NULLS LAST, phase_order DESC NULLS LAST,
               home_team DESC NULLS LAST, away_team DESC NULLS LAST, arena_id DESC NULLS LAST) AS rn
    FROM match_results)
  WHERE rn = 1),
j AS (SELECT m.*, a.official_name, a.city, a.capacity FROM m JOIN arenas a ON m.arena_id = a.arena_id),
t AS (SELECT home_team AS team FROM j UNION ALL SELECT away_team FROM j)
SELECT 'venue_utilization' AS view_name, count(*) AS rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS matches
FROM (SELECT count(*) AS n FROM j GROUP BY official_name, city, capacity)
UNION ALL
SELECT 'phase_trends', count(*), CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM j GROUP BY phase, phase_order)
UNION ALL
SELECT 'attendance_anomalies', count(*), count(*) FROM j
UNION ALL
SELECT 'team_draw', count(*), CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM t GROUP BY team)
