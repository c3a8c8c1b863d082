-- Every match row as a home row and an away row.
SELECT match_id, 'home' AS role, home_team AS team, attendance, arena_id FROM match_results
UNION ALL
SELECT match_id, 'away' AS role, away_team AS team, attendance, arena_id FROM match_results
