-- Per joined match: exact fill rate and the sell-out flag at 99.5% of capacity.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT match_id, arena_id, attendance, capacity, rate AS fill_rate,
       CAST(CASE WHEN attendance * 1000 >= capacity * 995 THEN 1 ELSE 0 END AS INTEGER) AS sellout
FROM j
