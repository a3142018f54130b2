with figures as (
    select [count(*) - count(columns(*)), count(if(trim(cast(columns(*) as varchar), ' ') = '', 1, null)),
            count(distinct columns(*))]
    from road_links
)
select column_name, (select count(*) from road_links) as n_rows,
       (select count(*) - count(distinct road_links) from road_links) as duplicate_rows, counts[1] as null_count,
       if(column_name = 'geometry_wkb', 0, counts[2]) as blank_count, counts[3] as distinct_count
from figures unpivot (counts for column_name in (columns(*)))
