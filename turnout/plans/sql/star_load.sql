-- Star load report: rows read, rows breaking the column contract, and whether each table loads (venues first).
WITH a AS (
  SELECT count(*) AS n,
         count_if(arena_id IS NULL OR source_name IS NULL OR official_name IS NULL OR city IS NULL
                  OR capacity IS NULL OR length(source_name) > 100 OR length(official_name) > 100
                  OR length(city) > 50) AS bad
  FROM arenas),
m AS (
  SELECT count(*) AS n,
         count_if(match_id IS NULL OR match_date IS NULL OR phase IS NULL OR phase_order IS NULL
                  OR home_team IS NULL OR away_team IS NULL OR attendance IS NULL OR arena_id IS NULL
                  OR length(phase) > 30 OR length(home_team) > 50 OR length(away_team) > 50
                  OR length(score) > 15) AS bad
  FROM match_results)
SELECT 'arenas' AS table_name, CAST(a.n AS BIGINT) AS rows_read, CAST(a.bad AS BIGINT) AS violations, a.bad = 0 AS loaded FROM a
UNION ALL
SELECT 'match_results', CAST(m.n AS BIGINT), CAST(m.bad AS BIGINT), m.bad = 0 AND a.bad = 0 FROM m, a
