with links as (select * from (${links_measured}) where ref_in_id is not null and nref_in_id is not null),
both_ways as (
    select *, 'F' as dir_code, ref_in_id as from_node, nref_in_id as to_node from links where dt in ('B', 'F', 'FWD', '1')
    union all
    select * replace (list_reverse(points) as points, [list_reverse(piece) for piece in list_reverse(pieces)] as pieces),
           'T', nref_in_id, ref_in_id
    from links
    where dt in ('B', 'T', 'REV', '2')
), ends as (
    select *, points[1][1] as start_lon, points[1][2] as start_lat, points[-1][1] as end_lon, points[-1][2] as end_lat
    from both_ways
)
${heading_of_ends}
