-- Source venue names held by more than one venue row.
SELECT source_name, count(*) AS arenas, list_sort(list(arena_id)) AS arena_ids
FROM arenas GROUP BY source_name HAVING count(*) > 1
