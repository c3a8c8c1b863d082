-- Per phase: exact mean percentage against the mean of rounded row percentages.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
p AS (SELECT phase, phase_order,
             CASE WHEN capacity = 0 THEN NULL ELSE attendance * 100.0::DOUBLE / capacity END AS pct,
             CASE WHEN capacity = 0 THEN NULL ELSE sign(attendance) * sign(capacity) * ((2000 * abs(attendance) + abs(capacity)) // (2 * abs(capacity))) / 10.0 END AS rounded_pct FROM j)
SELECT phase, phase_order, avg(pct) AS exact_pct, avg(rounded_pct)::DOUBLE AS rounded_mean_pct,
       avg(rounded_pct)::DOUBLE - avg(pct) AS drift
FROM p GROUP BY phase, phase_order
