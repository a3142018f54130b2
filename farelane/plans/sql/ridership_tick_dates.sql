select cast(row_number() over (order by service_date) as int) as day_no, service_date
from total_ridership
where route_id in ('A13', 'S87', 'U43', 'U52', 'W64') and service_date is not null
group by service_date
qualify day_no % 15 = 1
