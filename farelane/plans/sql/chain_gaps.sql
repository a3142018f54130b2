-- Distances are great-circle ones, on a sphere of the earth's mean radius, in US survey feet.
with joints as (
    select chain_id, seq, name_norm, link_id, to_node as node_id, end_lon, end_lat,
           lead(link_id) over along as next_link_id,
           lead(start_lon) over along as next_lon,
           lead(start_lat) over along as next_lat
    from (${edges_chained})
    window along as (partition by chain_id order by seq)
)
select chain_id, seq, name_norm, node_id, link_id, next_link_id,
       2 * 6371008.8 * 3937 / 1200 * asin(sqrt(
           sin(radians(next_lat - end_lat) / 2) ^ 2
           + cos(radians(end_lat)) * cos(radians(next_lat)) * sin(radians(next_lon - end_lon) / 2) ^ 2)) as gap_ft
from joints
where end_lon != next_lon or end_lat != next_lat
