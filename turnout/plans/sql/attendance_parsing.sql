-- Each distinct raw attendance text with its truncated integer value and status.
SELECT attendance AS raw, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS DECIMAL(38,10))) AS BIGINT) END AS value,
       CASE WHEN attendance IS NULL OR regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '' THEN 'missing'
            WHEN (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(regexp_replace(attendance, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS DECIMAL(38,10))) AS BIGINT) END) IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM (SELECT DISTINCT attendance FROM raw_fixtures)
