with shares as (
    select season, minutes_played, unnest(['pct_3_10', 'pct_10_16', 'pct_16_3p', 'pct_3p']) as share_column,
           unnest([if(isnan(p), null, p) for p in [pct_3_10, pct_10_16, pct_16_3p, pct_3p]]) as share
    from player_shooting
)
select season, share_column, count(*) - count(share) as n_missing, avg(coalesce(share, 0)) as mean_filled,
       avg(share) as mean_known,
       sum(share * minutes_played) filter (minutes_played > 0)
           / sum(minutes_played) filter (minutes_played > 0 and share is not null) as mean_by_minutes
from shares
group by all
