-- Spans of time in which one version of a match was current; reloads without a change open none.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id, loaded_at
      ORDER BY attendance DESC NULLS LAST, score DESC NULLS LAST, match_date DESC NULLS LAST,
               phase DESC NULLS LAST, phase_order DESC NULLS LAST, home_team DESC NULLS LAST,
               away_team DESC NULLS LAST, arena_id DESC NULLS LAST) AS rn
    FROM match_results)
  WHERE rn = 1),
c AS (
  SELECT *, row(match_date, phase, phase_order, home_team, away_team, score, attendance, arena_id)::VARCHAR AS content
  FROM v),
o AS (
  SELECT *, lag(content) OVER (PARTITION BY match_id ORDER BY loaded_at) AS earlier FROM c)
SELECT match_id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, match_date, phase, phase_order, home_team, away_team,
       score, attendance, arena_id
FROM o WHERE content IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at)
