with quartiles as (
    select route_id, quantile_cont(cast(riders as double), 0.25) as q1, quantile_cont(cast(riders as double), 0.75) as q3
    from total_ridership
    group by route_id
)
select route_id, service_date, riders, q1 - 1.5 * (q3 - q1) as low_fence, q3 + 1.5 * (q3 - q1) as high_fence
from total_ridership join quartiles using (route_id)
where riders < low_fence or riders > high_fence
