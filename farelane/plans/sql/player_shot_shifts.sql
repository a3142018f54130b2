with seasons as (
    select player_id, season, avg(pct_3_10) as short, avg(pct_10_16 + pct_16_3p) as mid, avg(pct_3p) as three
    from (${shooting_filled})
    group by all
)
select player_id, season, lag(season) over career as previous_season,
       round(short - lag(short) over career, 9) as short_change, round(mid - lag(mid) over career, 9) as mid_change,
       round(three - lag(three) over career, 9) as three_change
from seasons
window career as (partition by player_id order by season)
qualify previous_season is not null
