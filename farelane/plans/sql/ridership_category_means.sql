select route_type, bar_order, avg(avg_ridership) as avg_ridership
from (values ('Non-Affected Pre-Free', 1), ('Non-Affected Post-Free', 2),
             ('Affected Pre-Free', 3), ('Affected Post-Free', 4)) as bars(route_type, bar_order)
left join (${route_period_averages}) on category = route_type
group by all
