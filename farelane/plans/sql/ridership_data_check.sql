with counts as (${both_ridership_tables}),
names as (
    select table_name, unnest(['route_id', 'service_date', 'riders', 'is_fare_free']) as column_name
    from (values ('total_ridership'), ('paid_ridership')) as tables(table_name)
), cells as (
    select table_name, row(route_id, service_date, riders, is_fare_free) as whole_row,
           unnest(['route_id', 'service_date', 'riders', 'is_fare_free']) as column_name,
           unnest([route_id is null, service_date is null, riders is null, is_fare_free is null]) as is_null,
           cast(unnest([null, null, riders, is_fare_free]) as double) as value
    from counts
)
select table_name, column_name, 4 as n_columns, count(is_null) as n_rows,
       n_rows - count(distinct whole_row) as duplicate_rows, count(*) filter (is_null) as null_count,
       avg(value) as mean, stddev_samp(value) as stddev, min(value) as min_value, quantile_cont(value, 0.25) as q1,
       quantile_cont(value, 0.5) as median, quantile_cont(value, 0.75) as q3, max(value) as max_value, q3 - q1 as iqr
from names left join cells using (table_name, column_name)
group by table_name, column_name
