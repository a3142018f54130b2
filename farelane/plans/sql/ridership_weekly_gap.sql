with days as (${route_days}),
baselines as (select route_id, avg(riders) as baseline from days where day < 0 group by route_id having baseline > 0)
select cast(floor(day / 7) as int) as week_no, avg(riders / baseline) filter (is_pilot) as pilot_index,
       avg(riders / baseline) filter (not is_pilot) as other_index, pilot_index - other_index as gap
from days join baselines using (route_id)
group by week_no
