select route_id, lag(service_date) over (partition by route_id order by service_date) + 1 as gap_start,
       service_date - 1 as gap_end, cast(gap_end - gap_start + 1 as int) as n_days
from (${route_days})
qualify n_days > 0
