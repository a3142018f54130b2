with counts as (select *, true as is_total from total_ridership union all select *, false from paid_ridership)
select route_id, cast(service_date as date) as service_date,
       avg(riders) filter (is_total) as total_riders, avg(riders) filter (not is_total) as paid_riders
from counts
where route_id is not null and riders is not null and length(service_date) = 10
  and cast(try_cast(service_date as date) as varchar) = service_date
group by route_id, service_date
