with days as (${route_days}),
starts as (select distinct service_date as start_date from days),
earlier as (select start_date, route_id, avg(riders) as mean from starts join days on service_date < start_date group by all),
later as (
    select start_date, route_id, is_pilot, avg(riders) as mean
    from starts join days on service_date >= start_date
    group by all
), changes as (
    select start_date, is_pilot, later.mean - earlier.mean as change from later left join earlier using (start_date, route_id)
)
select start_date, count(change) filter (is_pilot) as n_pilot, count(change) filter (not is_pilot) as n_other,
       avg(change) filter (is_pilot) as pilot_change, avg(change) filter (not is_pilot) as other_change,
       pilot_change - other_change as effect
from changes
group by start_date
