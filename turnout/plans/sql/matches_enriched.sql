-- Match-grain wide table; the row percentage multiplies before dividing, rounded exactly.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT match_id, match_date, phase, phase_order, home_team, away_team, score, attendance,
       official_name AS venue_name, city, capacity, CASE WHEN capacity = 0 THEN NULL ELSE sign(attendance) * sign(capacity) * ((2000 * abs(attendance) + abs(capacity)) // (2 * abs(capacity))) / 10.0 END AS fill_rate_pct
FROM j ORDER BY match_id, loaded_at
