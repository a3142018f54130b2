select if(route_id in ('A13', 'S87', 'U43', 'U52', 'W64'), 'Affected Routes', 'Non-Affected Routes') as route_group,
       service_date, count(*) as n_rows, avg(riders) as avg_riders
from total_ridership
where service_date is not null
group by all
