with samples as (
    select 'all' as subject, route_group = 'Affected Routes' as is_first, avg_change as value
    from (${route_ridership_change})
    union all
    select 'all', null, null
)
select n1 as n_affected, n2 as n_non_affected, mean1 - mean2 as effect, t_statistic, df, reported_p as p_value
from (${welch_of_samples})
