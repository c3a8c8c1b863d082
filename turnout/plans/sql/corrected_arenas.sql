-- The venue table with proposed capacities applied.
WITH v AS (SELECT arena_id, count(*) AS matches, min(attendance) AS lo, max(attendance) AS hi
           FROM match_results WHERE attendance IS NOT NULL GROUP BY arena_id),
c AS (SELECT v.arena_id, v.lo AS proposed FROM v JOIN arenas a ON v.arena_id = a.arena_id
      WHERE v.matches >= 2 AND a.capacity IS NOT NULL AND v.lo = v.hi AND v.lo > a.capacity)
SELECT a.arena_id, a.source_name, a.official_name, a.city, a.country,
       coalesce(c.proposed, a.capacity) AS capacity, c.proposed IS NOT NULL AS corrected
FROM arenas a LEFT JOIN c ON a.arena_id = c.arena_id
