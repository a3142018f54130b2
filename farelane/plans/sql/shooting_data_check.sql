with players as (
    select player_id, season, player_name, team, pos, age, games, minutes_played,
           nullif(columns('^pct_.*'), cast('NaN' as double)) as "\0"
    from player_shooting
), cells as (
    select season, players as whole_row,
           unnest(['player_id', 'age', 'games', 'minutes_played', 'pct_3_10', 'pct_10_16', 'pct_16_3p', 'pct_3p',
                   'player_name', 'team', 'pos']) as column_name,
           unnest([player_id, age, games, minutes_played, pct_3_10, pct_10_16, pct_16_3p, pct_3p]) as value,
           unnest([null, null, null, null, null, null, null, null, player_name, team, pos]) as text
    from players
), shifted as (
    -- The spread is taken above the minimum: on ten-digit ids, stddev_samp itself loses digits.
    select *, value - min(value) over (partition by season, column_name) as excess from cells
)
select season, column_name, count(*) as n_rows, n_rows - count(distinct whole_row) as duplicate_rows,
       count(*) filter (value is null and text is null) as null_count,
       avg(value) as mean, stddev_samp(excess) as stddev, min(value) as min_value, quantile_cont(value, 0.25) as q1,
       quantile_cont(value, 0.5) as median, quantile_cont(value, 0.75) as q3, max(value) as max_value, q3 - q1 as iqr
from shifted
group by season, column_name
