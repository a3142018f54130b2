with days as (${route_days}),
pairs as (
    select p.route_id as pilot_route, c.route_id as control_route, count(*) as n_days, corr(p.riders, c.riders) as correlation
    from days as p join days as c using (day)
    where day < 0 and p.is_pilot and not c.is_pilot
    group by all
    having n_days >= 14 and count(distinct p.riders) > 1 and count(distinct c.riders) > 1
)
select pilot_route, cast(row_number() over (
           partition by pilot_route order by round(correlation, 9) desc, control_route) as int) as match_rank,
       control_route, n_days, correlation
from pairs
qualify match_rank <= 10
