-- Each distinct raw venue value with the neutral-site marker removed.
SELECT venue AS raw, regexp_replace(regexp_replace(regexp_replace(venue, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\(Neutral Site\)', '', 'g'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS venue FROM (SELECT DISTINCT venue FROM raw_fixtures WHERE venue IS NOT NULL)
