select table_name, cast(row_number() over (
           partition by table_name order by service_date, route_id, riders, is_fare_free) as int) as row_no,
       route_id, service_date, riders, is_fare_free
from (${both_ridership_tables})
qualify row_no <= 5
