-- Each monthly extract built anew and compared, match by match, with the extract of the month before.
WITH loads AS (
  SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month FROM match_results WHERE loaded_at IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(load_month), max(load_month), INTERVAL 1 MONTH)) AS DATE) AS month FROM loads),
extracts AS (
  SELECT month, match_id, arena_id, attendance
  FROM months JOIN loads ON load_month <= month
  QUALIFY row_number() OVER (
    PARTITION BY month, match_id
    ORDER BY loaded_at DESC, attendance DESC NULLS LAST, score DESC NULLS LAST,
             match_date DESC NULLS LAST, phase DESC NULLS LAST, phase_order DESC NULLS LAST,
             home_team DESC NULLS LAST, away_team DESC NULLS LAST, arena_id DESC NULLS LAST) = 1),
pairs AS (
  SELECT n.month, n.arena_id, n.attendance, b.month IS NOT NULL AS known, b.arena_id AS old_arena,
         b.attendance AS old_attendance
  FROM extracts n LEFT JOIN extracts b
    ON b.match_id IS NOT DISTINCT FROM n.match_id AND b.month = CAST(n.month - INTERVAL 1 MONTH AS DATE)),
changes AS (
  SELECT month, arena_id, 'added' AS kind, coalesce(attendance, 0) AS people
  FROM pairs WHERE NOT known OR arena_id IS DISTINCT FROM old_arena
  UNION ALL
  SELECT month, old_arena, 'removed', coalesce(old_attendance, 0)
  FROM pairs WHERE known AND arena_id IS DISTINCT FROM old_arena
  UNION ALL
  SELECT month, arena_id, 'corrected', coalesce(attendance, 0) - coalesce(old_attendance, 0)
  FROM pairs
  WHERE known AND arena_id IS NOT DISTINCT FROM old_arena AND attendance IS DISTINCT FROM old_attendance),
venues AS (SELECT arena_id, max(capacity) AS capacity FROM arenas GROUP BY arena_id),
totals AS (
  SELECT month, arena_id, count(*) AS matches, sum(coalesce(attendance, 0)) AS total_attendance,
         -- The mean of the rates, as one division: a mean of rounded rates is off in its last digits.
         CASE WHEN count(attendance) * max(capacity) <> 0
              THEN 100.0::DOUBLE * sum(attendance) / (count(attendance) * max(capacity)) END AS fill_pct
  FROM extracts JOIN venues USING (arena_id) GROUP BY month, arena_id)
SELECT c.month, c.arena_id,
       count(*) FILTER (kind = 'added') AS added_matches,
       CAST(coalesce(sum(people) FILTER (kind = 'added'), 0) AS BIGINT) AS added_attendance,
       count(*) FILTER (kind = 'removed') AS removed_matches,
       CAST(coalesce(sum(people) FILTER (kind = 'removed'), 0) AS BIGINT) AS removed_attendance,
       count(*) FILTER (kind = 'corrected') AS corrected_matches,
       CAST(coalesce(sum(people) FILTER (kind = 'corrected'), 0) AS BIGINT) AS corrected_attendance,
       coalesce(any_value(t.matches), 0) AS matches,
       CAST(coalesce(any_value(t.total_attendance), 0) AS BIGINT) AS total_attendance,
       any_value(p.fill_pct) AS previous_fill_pct, any_value(t.fill_pct) AS fill_pct
FROM changes c JOIN venues USING (arena_id)
LEFT JOIN totals t ON t.month = c.month AND t.arena_id = c.arena_id
LEFT JOIN totals p ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE) AND p.arena_id = c.arena_id
GROUP BY c.month, c.arena_id
