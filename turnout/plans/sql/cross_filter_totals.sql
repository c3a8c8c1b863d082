-- Totals by venue, phase and team, and with any of the three left out; a match counts once without a team.
WITH j AS (SELECT m.*, a.capacity, CASE WHEN a.capacity = 0 THEN NULL ELSE m.attendance::DOUBLE / a.capacity END AS rate
           FROM match_results m JOIN arenas a ON m.arena_id = a.arena_id),
s AS (SELECT *, unnest([NULL, home_team, away_team]) AS team FROM j)
SELECT arena_id, phase, phase_order, team, count(*) AS matches, count(attendance) AS attended,
       CAST(coalesce(sum(attendance), 0) AS BIGINT) AS total_attendance, count(rate) AS rated,
       coalesce(sum(rate), 0) AS fill_sum,
       CAST(sum(CASE WHEN attendance * 1000 >= capacity * 995 THEN 1 ELSE 0 END) AS BIGINT) AS sellout_matches
FROM s GROUP BY GROUPING SETS ((arena_id, phase, phase_order, team), (arena_id, team), (phase, phase_order, team), (team))
