select table_name, route_id, service_date, count(*) as n_rows, count(distinct row(riders, is_fare_free)) as n_versions,
       min(riders) as min_riders, max(riders) as max_riders
from (${both_ridership_tables})
group by all
having n_rows > 1
