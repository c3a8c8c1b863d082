-- Rows written per dashboard extract: the row count of each extract's query.
SELECT 'venue_utilization' AS extract_name, CAST(count(*) AS BIGINT) AS rows FROM (
-- Venue utilization: per (official name, city, capacity) of the joined venue.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT official_name AS venue_name, city, capacity,
       count(*) AS matches_hosted,
       CAST(sum(attendance) AS BIGINT) AS total_attendance,
       CASE WHEN count(rate) > 0 THEN
         ((2000 * CAST(sum(CASE WHEN rate IS NOT NULL THEN attendance END) AS HUGEINT) + count(rate) * capacity)
          // (2 * count(rate) * capacity)) / 10.0 END AS avg_fill_rate_pct,
       CAST(sum(CASE WHEN attendance * 1000 >= capacity * 995 THEN 1 ELSE 0 END) AS BIGINT) AS sellout_matches
FROM j GROUP BY official_name, city, capacity
)
UNION ALL
SELECT 'phase_trends' AS extract_name, CAST(count(*) AS BIGINT) AS rows FROM (
-- Phase trends: per stored (phase, phase_order), in phase order.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT phase, phase_order, count(*) AS matches,
       CAST(round(avg(attendance)) AS BIGINT) AS avg_attendance,
       round(100 * avg(rate), 1) AS avg_fill_rate_pct
FROM j GROUP BY phase, phase_order ORDER BY phase_order, phase
)
UNION ALL
SELECT 'attendance_anomalies' AS extract_name, CAST(count(*) AS BIGINT) AS rows FROM (
-- Attendance anomalies: every joined match's z-score against its own venue.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
st AS (SELECT arena_id, avg(rate) AS mean_rate, stddev_samp(rate) AS sd FROM j GROUP BY arena_id),
z AS (SELECT j.match_id, j.match_date, j.phase, j.home_team, j.away_team, j.official_name AS venue_name,
             j.attendance, round(100 * j.rate, 1) + 0 AS fill_rate_pct,
             round(100 * st.mean_rate, 1) + 0 AS venue_avg_pct,
             round(CASE WHEN st.sd <> 0 THEN (j.rate - st.mean_rate) / st.sd END, 2) + 0 AS z_score
      FROM j JOIN st USING (arena_id))
SELECT * FROM z ORDER BY abs(z_score) DESC NULLS LAST, match_id
)
UNION ALL
SELECT 'team_draw' AS extract_name, CAST(count(*) AS BIGINT) AS rows FROM (
-- Team draw: each joined match counted once for the home side and once for the away side.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
s AS (SELECT home_team AS team, attendance, rate FROM j
      UNION ALL SELECT away_team AS team, attendance, rate FROM j)
SELECT team, count(*) AS matches_played,
       CAST(round(avg(attendance)) AS BIGINT) AS avg_attendance,
       round(100 * avg(rate), 1) AS avg_fill_rate_pct
FROM s GROUP BY team ORDER BY avg_fill_rate_pct DESC NULLS LAST, team
)
UNION ALL
SELECT 'matches_enriched' AS extract_name, CAST(count(*) AS BIGINT) AS rows FROM (
-- Match-grain wide table; the row percentage multiplies before dividing, rounded exactly.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT match_id, match_date, phase, phase_order, home_team, away_team, score, attendance,
       official_name AS venue_name, city, capacity, CASE WHEN capacity = 0 THEN NULL ELSE sign(attendance) * sign(capacity) * ((2000 * abs(attendance) + abs(capacity)) // (2 * abs(capacity))) / 10.0 END AS fill_rate_pct
FROM j ORDER BY match_id, loaded_at
)
