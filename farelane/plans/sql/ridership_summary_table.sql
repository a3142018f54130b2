select split_part(route_type, ' ', 1) || ' Routes' as route_group,
       max(avg_ridership) filter (route_type like '%Pre-Free') as pre_free,
       max(avg_ridership) filter (route_type like '%Post-Free') as post_free, post_free - pre_free as difference
from (${ridership_category_means})
group by route_group
