-- The rows of a table ends(start_lon, start_lat, end_lon, end_lat, ...) with their bearing and cardinal direction.
select *,
       (degrees(atan2(sin(radians(end_lon - start_lon)) * cos(radians(end_lat)),
                      cos(radians(start_lat)) * sin(radians(end_lat))
                      - sin(radians(start_lat)) * cos(radians(end_lat)) * cos(radians(end_lon - start_lon))))
        + 360) % 360 as bearing_deg,
       ['N', 'E', 'S', 'W', 'N'][1 + cast(floor((bearing_deg + 45) / 90) as int)] as cardinal_direction
from ends
