select route_id, service_date, revision_id, riders, is_fare_free,
       count(distinct revision_id) over (partition by route_id, service_date) as n_revisions
from ridership_revisions
where route_id is not null and service_date is not null
qualify row_number() over (partition by route_id, service_date order by received_at desc, revision_id desc) = 1
