with texts as (
    select *, array_to_string([if(len(piece) = 0, 'EMPTY', '(' || array_to_string([p[1] || ' ' || p[2] for p in piece], ', ') || ')')
                               for piece in pieces], ', ') as body
    from (${edges_oriented})
)
select link_id, dir_code,
       st_aswkb(cast(if(wkt like 'MULTI%', 'MULTILINESTRING (' || body || ')', 'LINESTRING ' || body) as geometry))
           as geometry_wkb,
       cast(len(pieces) as int) as n_pieces, cast(len(points) as int) as n_points
from texts
