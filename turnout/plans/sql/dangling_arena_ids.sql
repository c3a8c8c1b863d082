-- Venue keys with no venue row, with the number of match rows carrying each.
SELECT arena_id, count(*) AS rows FROM match_results m
WHERE m.arena_id IS NULL OR NOT EXISTS (SELECT 1 FROM arenas a WHERE a.arena_id = m.arena_id)
GROUP BY arena_id
