-- Every row of the release with its line as a list of pieces, each a list of [longitude, latitude].
with texts as (select *, try(st_astext(st_geomfromwkb(geometry_wkb))) as wkt from road_links),
lines as (
    select *, [[cast(string_split(p, ' ') as double[]) for p in regexp_extract_all(piece, '[^ ,()]+ [^ ,()]+')]
               for piece in regexp_extract_all(wkt, '\([^()]*\)|EMPTY')] as pieces
    from texts
)
select * replace (cast(link_id as varchar) as link_id, cast(ref_in_id as varchar) as ref_in_id,
                  cast(nref_in_id as varchar) as nref_in_id),
       upper(trim(dir_travel, ' ')) as dt,
       upper(replace(regexp_replace(coalesce(st_name, ''), '[ \t\n\v\f\r]', '', 'g'), 'ß', 'SS')) as name_norm,
       flatten(pieces) as points,
       case when geometry_wkb is null then 'no_geometry'
            when regexp_matches(hex(geometry_wkb), '^0[01].{8}')
                 and not regexp_matches(hex(geometry_wkb), '^(010[25]000000|000000000[25])') then 'not_a_line'
            when wkt is null or len([p for p in points if not (abs(p[1]) <= 180 and abs(p[2]) <= 90)]) > 0 then 'malformed'
            when len(points) = 0 then 'empty' end as problem
from lines
