-- Row and non-null measure counts of the four input tables.
SELECT 'arenas' AS table_name, count(*) AS rows, count(capacity) AS non_null FROM arenas
UNION ALL SELECT 'raw_fixtures', count(*), count(attendance) FROM raw_fixtures
UNION ALL SELECT 'match_results', count(*), count(attendance) FROM match_results
UNION ALL SELECT 'schedule_pages', count(*), count(html) FROM schedule_pages
