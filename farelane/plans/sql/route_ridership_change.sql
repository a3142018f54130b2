with averages as (${route_period_averages})
select replace(pre.category, 'Pre-Free', 'Routes') as route_group, pre.route_id, pre.avg_ridership as pre_avg,
       post.avg_ridership as post_avg, post_avg - pre_avg as avg_change
from averages as pre
join averages as post on post.route_id = pre.route_id and post.category = replace(pre.category, 'Pre', 'Post')
where pre.category like '%Pre-Free'
