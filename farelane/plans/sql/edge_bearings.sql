select link_id, dir_code, start_lon, start_lat, end_lon, end_lat, bearing_deg, cardinal_direction from (${edges_oriented})
