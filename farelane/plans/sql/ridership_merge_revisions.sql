with latest as (${latest_revisions})
select route_id, service_date, riders, is_fare_free, true as revised from latest
union all
select *, false from total_ridership anti join latest using (route_id, service_date)
