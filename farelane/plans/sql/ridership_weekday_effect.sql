with changes as (
    select route_id, is_pilot, isodow(service_date) as weekday,
           avg(riders) filter (day >= 0) - avg(riders) filter (day < 0) as change
    from (${route_days})
    group by all
)
select cast(weekday as int) as weekday_no, avg(change) filter (is_pilot) as pilot_change,
       avg(change) filter (not is_pilot) as other_change, pilot_change - other_change as effect
from range(1, 8) as week(weekday) left join changes using (weekday)
group by weekday
