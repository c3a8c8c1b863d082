-- Per team: home and away appearances and mean fill rates, and home minus away in points.
WITH j AS (SELECT m.*, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
s AS (SELECT home_team AS team, 'home' AS role, rate FROM j
      UNION ALL SELECT away_team AS team, 'away' AS role, rate FROM j)
SELECT team,
       CAST(count_if(role = 'home') AS BIGINT) AS home_matches,
       CAST(count_if(role = 'away') AS BIGINT) AS away_matches,
       round(100 * avg(CASE WHEN role = 'home' THEN rate END), 1) + 0 AS home_fill_rate_pct,
       round(100 * avg(CASE WHEN role = 'away' THEN rate END), 1) + 0 AS away_fill_rate_pct,
       round(100 * (avg(CASE WHEN role = 'home' THEN rate END) - avg(CASE WHEN role = 'away' THEN rate END)), 1) + 0 AS home_advantage_pts
FROM s GROUP BY team
