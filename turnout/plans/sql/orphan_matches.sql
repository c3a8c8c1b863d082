-- Match rows whose venue key is null or matches no venue.
SELECT * FROM match_results m
WHERE m.arena_id IS NULL OR NOT EXISTS (SELECT 1 FROM arenas a WHERE a.arena_id = m.arena_id)
