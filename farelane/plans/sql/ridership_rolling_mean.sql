with days as (${route_days})
select d.route_id, d.service_date, d.riders, avg(w.riders) as mean_7d, cast(count(*) as int) as n_days
from days as d join days as w on w.route_id = d.route_id and w.day between d.day - 6 and d.day
group by all
