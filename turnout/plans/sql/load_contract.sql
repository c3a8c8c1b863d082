-- Not-null and length-limit violations of both star tables.
WITH r AS (
  SELECT 'arenas' AS table_name, 'arena_id' AS column_name, 'not_null' AS rule, count_if(arena_id IS NULL) AS rows FROM arenas
  UNION ALL SELECT 'arenas', 'source_name', 'not_null', count_if(source_name IS NULL) FROM arenas
  UNION ALL SELECT 'arenas', 'source_name', 'max_length', count_if(length(source_name) > 100) FROM arenas
  UNION ALL SELECT 'arenas', 'official_name', 'not_null', count_if(official_name IS NULL) FROM arenas
  UNION ALL SELECT 'arenas', 'official_name', 'max_length', count_if(length(official_name) > 100) FROM arenas
  UNION ALL SELECT 'arenas', 'city', 'not_null', count_if(city IS NULL) FROM arenas
  UNION ALL SELECT 'arenas', 'city', 'max_length', count_if(length(city) > 50) FROM arenas
  UNION ALL SELECT 'arenas', 'capacity', 'not_null', count_if(capacity IS NULL) FROM arenas
  UNION ALL SELECT 'match_results', 'match_id', 'not_null', count_if(match_id IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'match_date', 'not_null', count_if(match_date IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'phase', 'not_null', count_if(phase IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'phase', 'max_length', count_if(length(phase) > 30) FROM match_results
  UNION ALL SELECT 'match_results', 'phase_order', 'not_null', count_if(phase_order IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'home_team', 'not_null', count_if(home_team IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'home_team', 'max_length', count_if(length(home_team) > 50) FROM match_results
  UNION ALL SELECT 'match_results', 'away_team', 'not_null', count_if(away_team IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'away_team', 'max_length', count_if(length(away_team) > 50) FROM match_results
  UNION ALL SELECT 'match_results', 'score', 'max_length', count_if(length(score) > 15) FROM match_results
  UNION ALL SELECT 'match_results', 'attendance', 'not_null', count_if(attendance IS NULL) FROM match_results
  UNION ALL SELECT 'match_results', 'arena_id', 'not_null', count_if(arena_id IS NULL) FROM match_results)
SELECT table_name, column_name, rule, CAST(rows AS BIGINT) AS rows FROM r WHERE rows > 0
