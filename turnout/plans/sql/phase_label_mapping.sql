-- Each distinct raw round label with its phase and business order.
SELECT round, CASE WHEN regexp_replace(regexp_replace(round, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IN ('Group stage', 'Round of 16', 'Quarter-finals', 'Semi-finals', 'Final') THEN regexp_replace(regexp_replace(round, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') END AS phase, CAST(CASE regexp_replace(regexp_replace(round, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') WHEN 'Group stage' THEN 1 WHEN 'Round of 16' THEN 2 WHEN 'Quarter-finals' THEN 3 WHEN 'Semi-finals' THEN 4 WHEN 'Final' THEN 5 ELSE 0 END AS INTEGER) AS phase_order FROM (SELECT DISTINCT round FROM raw_fixtures)
