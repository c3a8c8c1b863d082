-- Team draw: each joined match counted once for the home side and once for the away side.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
s AS (SELECT home_team AS team, attendance, rate FROM j
      UNION ALL SELECT away_team AS team, attendance, rate FROM j)
SELECT team, count(*) AS matches_played,
       CAST(round(avg(attendance)) AS BIGINT) AS avg_attendance,
       round(100 * avg(rate), 1) AS avg_fill_rate_pct
FROM s GROUP BY team ORDER BY avg_fill_rate_pct DESC NULLS LAST, team
