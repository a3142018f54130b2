with ends as (
    select chain_id, name_norm, arg_min(columns('^(from_node|start_lon|start_lat)$'), seq),
           arg_max(columns('^(to_node|end_lon|end_lat)$'), seq), count(*) as n_edges, sum(length_ft) as length_ft
    from (${edges_chained})
    group by chain_id, name_norm
)
select chain_id, name_norm, from_node, to_node, n_edges, length_ft, length_ft / 5280 as length_miles,
       bearing_deg, cardinal_direction
from (${heading_of_ends})
