with ends as (
    select unnest([ref_in_id, nref_in_id]) as node_id, unnest([points[1], points[-1]]) as place from (${links_measured})
)
select node_id, count(*) as n_ends, count(distinct place) as n_positions, min(place[1]) as min_lon,
       max(place[1]) as max_lon, min(place[2]) as min_lat, max(place[2]) as max_lat
from ends
where node_id is not null
group by node_id
having n_positions > 1
