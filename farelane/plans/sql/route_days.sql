select route_id, cast(service_date as date) as service_date, avg(riders) as riders,
       route_id in ('A13', 'S87', 'U43', 'U52', 'W64') as is_pilot,
       cast(service_date as date) - date '2023-09-24' as day
from total_ridership
where route_id is not null and riders is not null and length(service_date) = 10
  and cast(try_cast(service_date as date) as varchar) = service_date
group by route_id, service_date
