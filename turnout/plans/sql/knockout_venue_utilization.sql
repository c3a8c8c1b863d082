-- Venue utilization over knockout-phase matches only.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT official_name AS venue_name, city, capacity,
       count(*) AS matches_hosted,
       CAST(sum(attendance) AS BIGINT) AS total_attendance,
       CASE WHEN count(rate) > 0 THEN
         ((2000 * CAST(sum(CASE WHEN rate IS NOT NULL THEN attendance END) AS HUGEINT) + count(rate) * capacity)
          // (2 * count(rate) * capacity)) / 10.0 END AS avg_fill_rate_pct,
       CAST(sum(CASE WHEN attendance * 1000 >= capacity * 995 THEN 1 ELSE 0 END) AS BIGINT) AS sellout_matches
FROM j WHERE phase IN ('Quarter-finals', 'Semi-finals', 'Final')
GROUP BY official_name, city, capacity
