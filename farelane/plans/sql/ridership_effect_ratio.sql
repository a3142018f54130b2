select count(avg_change) filter (route_group = 'Affected Routes') as affected_routes,
       count(avg_change) filter (route_group = 'Non-Affected Routes') as non_affected_routes,
       avg(avg_change) filter (route_group = 'Affected Routes') as affected_change,
       avg(avg_change) filter (route_group = 'Non-Affected Routes') as non_affected_change,
       affected_change / nullif(non_affected_change, 0) as change_ratio
from (${route_ridership_change})
