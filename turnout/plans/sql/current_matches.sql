-- Current match table: per match_id the row with the greatest loaded_at, then attendance, then score (nulls lowest).
SELECT match_id, match_date, phase, phase_order, home_team, away_team, score, attendance, arena_id, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY match_id
    ORDER BY loaded_at DESC, attendance DESC NULLS LAST, score DESC NULLS LAST,
             match_date DESC NULLS LAST, phase DESC NULLS LAST, phase_order DESC NULLS LAST,
             home_team DESC NULLS LAST, away_team DESC NULLS LAST, arena_id DESC NULLS LAST) AS rn
  FROM match_results)
WHERE rn = 1
