-- Phase trends over venue 7 only.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT phase, phase_order, count(*) AS matches,
       CAST(round(avg(attendance)) AS BIGINT) AS avg_attendance,
       round(100 * avg(rate), 1) AS avg_fill_rate_pct
FROM j WHERE arena_id IN (7) GROUP BY phase, phase_order ORDER BY phase_order, phase
