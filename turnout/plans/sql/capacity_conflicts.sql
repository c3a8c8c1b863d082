-- Venues whose matches all show one identical attendance above the listed capacity.
WITH v AS (SELECT arena_id, count(*) AS matches, min(attendance) AS lo, max(attendance) AS hi
           FROM match_results WHERE attendance IS NOT NULL GROUP BY arena_id)
SELECT v.arena_id, a.capacity AS listed_capacity, v.lo AS proposed_capacity, v.matches
FROM v JOIN arenas a ON v.arena_id = a.arena_id
WHERE v.matches >= 2 AND a.capacity IS NOT NULL AND v.lo = v.hi AND v.lo > a.capacity
