select route_group, service_date, avg_riders, service_date >= '2023-09-24' as is_after_start from (${daily_means})
