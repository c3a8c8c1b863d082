-- Mean row fill rate per (official name, city), best first.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT official_name AS venue_name, city, count(*) AS matches_hosted,
       round(100 * avg(rate), 1) AS avg_fill_rate_pct
FROM j GROUP BY official_name, city
ORDER BY avg_fill_rate_pct DESC NULLS LAST, venue_name, city
