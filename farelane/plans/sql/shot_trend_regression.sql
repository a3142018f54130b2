with shares as (
    select shot_type, share as y, cast(season[:4] as int) - 2009 as x, greatest(x, 0) as h
    from (${shares_by_shot_type})
    where regexp_matches(season, '^[0-9]{4}')
), moments as (
    select shot_type, avg(x) as mean_x, avg(h) as mean_h, avg(y) as mean_y,
           var_pop(x) * var_pop(h) - covar_pop(x, h) ** 2 as determinant,
           (var_pop(h) * covar_pop(x, y) - covar_pop(x, h) * covar_pop(h, y)) / determinant as slope,
           (var_pop(x) * covar_pop(h, y) - covar_pop(x, h) * covar_pop(x, y)) / determinant as slope_change,
           mean_y - slope * mean_x - slope_change * mean_h as level_2009
    from shares
    group by shot_type
    having count(distinct x) >= 3 and min(x) < 0 and max(x) > 0
)
select shot_type, count(y) as n_rows, level_2009, slope, slope_change,
       1 - avg((y - level_2009 - slope * x - slope_change * h) ** 2) / nullif(var_pop(y), 0) as r_squared
from (values ('Short-Range'), ('Mid-Range'), ('3-Pointer')) as types(shot_type)
left join shares using (shot_type)
left join moments using (shot_type)
group by shot_type, level_2009, slope, slope_change
