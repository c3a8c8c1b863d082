-- Matches by absolute deviation from their venue's fixed mean.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
n AS (SELECT arena_id, count(*) AS n, sum(attendance) AS total FROM j WHERE rate IS NOT NULL GROUP BY arena_id),
d AS (SELECT j.match_id, j.match_date, j.phase, j.arena_id, j.official_name AS venue_name,
             CASE WHEN j.capacity = 0 THEN NULL ELSE sign(j.attendance) * sign(j.capacity) * ((2000 * abs(j.attendance) + abs(j.capacity)) // (2 * abs(j.capacity))) / 10.0 END AS fill_rate_pct, round(100.0::DOUBLE * n.total / (n.n * nullif(j.capacity, 0)), 1) + 0 AS venue_mean_pct,
             round(100.0::DOUBLE * (j.attendance * n.n - n.total) / (n.n * nullif(j.capacity, 0)), 1) + 0 AS deviation_pts,
             CASE WHEN j.rate IS NULL THEN NULL WHEN j.attendance * n.n > n.total THEN 'above'
                  WHEN j.attendance * n.n < n.total THEN 'below' ELSE 'at' END AS direction
      FROM j LEFT JOIN n USING (arena_id))
SELECT * FROM d ORDER BY abs(deviation_pts) DESC NULLS LAST, match_id, arena_id
