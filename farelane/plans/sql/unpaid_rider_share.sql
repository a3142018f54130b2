select route_id, cast(date_trunc('month', service_date) as date) as month_start, count(*) as n_days,
       sum(d.total_riders) as total_riders, sum(d.paid_riders) as paid_riders,
       1 - sum(d.paid_riders) / nullif(sum(d.total_riders), 0) as unpaid_share
from (${paid_and_total_days}) as d
where d.total_riders is not null and d.paid_riders is not null
group by all
