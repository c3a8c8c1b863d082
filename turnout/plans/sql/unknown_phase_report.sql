-- Trimmed round labels outside the known phases, with their row counts.
WITH k AS (SELECT regexp_replace(regexp_replace(round, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS label FROM raw_fixtures WHERE NOT (attendance IS NULL OR regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = ''))
SELECT label, count(*) AS rows FROM k
WHERE label IS NULL OR label NOT IN ('Group stage', 'Round of 16', 'Quarter-finals', 'Semi-finals', 'Final')
GROUP BY label
