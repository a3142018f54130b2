select season, case when grouping(team) = 0 then 'team' when grouping(pos) = 0 then 'pos' else 'season' end as grain,
       coalesce(team, pos, 'all') as member, count(*) as n_rows, count(distinct player_id) as n_players,
       avg(pct_3_10) as short_range, avg(pct_10_16) + avg(pct_16_3p) as mid_range, avg(pct_3p) as three_point
from (${shooting_filled})
group by grouping sets ((season, team), (season, pos), (season))
