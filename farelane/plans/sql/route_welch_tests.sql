with samples as (select route_id as subject, day < 0 as is_first, riders as value from (${route_days}))
select subject as route_id, n1 as n_before, n2 as n_after, mean1 as mean_before, mean2 as mean_after,
       t_statistic, df, reported_p as p_value
from (${welch_of_samples})
