select route_id, service_date,
       case when paid_riders is null then 'only_total' when total_riders is null then 'only_paid'
            else 'paid_above_total' end as problem,
       total_riders, paid_riders
from (${paid_and_total_days})
where (paid_riders <= total_riders) is not true
