-- Per venue and calendar month: matches, attendance and mean fill rate over the latest version of each match.
WITH cur AS (
SELECT match_id, match_date, phase, phase_order, home_team, away_team, score, attendance, arena_id, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY match_id
    ORDER BY loaded_at DESC, attendance DESC NULLS LAST, score DESC NULLS LAST,
             match_date DESC NULLS LAST, phase DESC NULLS LAST, phase_order DESC NULLS LAST,
             home_team DESC NULLS LAST, away_team DESC NULLS LAST, arena_id DESC NULLS LAST) AS rn
  FROM match_results)
WHERE rn = 1
),
j AS (SELECT c.*, a.official_name, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE c.attendance::DOUBLE / a.capacity END AS rate
      FROM cur c JOIN arenas a ON c.arena_id = a.arena_id)
SELECT arena_id, official_name AS venue_name, CAST(date_trunc('month', match_date) AS DATE) AS month,
       count(*) AS matches, CAST(sum(attendance) AS BIGINT) AS total_attendance,
       CASE WHEN count(rate) > 0 THEN
         ((2000 * CAST(sum(CASE WHEN rate IS NOT NULL THEN attendance END) AS HUGEINT) + count(rate) * max(capacity))
          // (2 * count(rate) * max(capacity))) / 10.0 END AS avg_fill_rate_pct
FROM j GROUP BY arena_id, official_name, CAST(date_trunc('month', match_date) AS DATE)
