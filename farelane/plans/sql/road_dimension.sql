select link_id || dir_code as link_direction, chain_id, link_id, name_norm as route_name, dir_code as direction_code,
       seq as sequence, from_node as from_node_id, to_node as to_node_id, start_lat, start_lon, end_lat, end_lon,
       name_norm as street_name_norm, length_ft as length_feet, bearing_deg as bearing_degrees,
       lines.geometry_wkb as geometry, cardinal_direction
from (${edges_chained}) join (${edge_geometries}) as lines using (link_id, dir_code)
