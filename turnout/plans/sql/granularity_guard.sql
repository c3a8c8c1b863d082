-- Per match id: venue name and attendance when single-valued, else '*'.
WITH j AS (SELECT m.*, a.official_name, a.city, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id)
SELECT match_id, count(*) AS rows,
       CASE WHEN count(official_name) = 0 OR (count(official_name) = count(*) AND min(official_name) = max(official_name))
            THEN min(official_name) ELSE '*' END AS venue_name,
       CASE WHEN count(attendance) = 0 OR (count(attendance) = count(*) AND min(attendance) = max(attendance))
            THEN CAST(min(attendance) AS VARCHAR) ELSE '*' END AS attendance
FROM j GROUP BY match_id
