with days as (select *, cast(day >= 0 as int) as step from (${route_days})),
moments as (
    select route_id, count(*) as n_days, avg(day) as mean_day, avg(step) as mean_step, avg(riders) as mean_riders,
           var_pop(day) as dd, var_pop(step) as ss, covar_pop(day, step) as ds,
           covar_pop(day, riders) as dy, covar_pop(step, riders) as sy
    from days
    group by route_id
    having sum(step) >= 2 and sum(1 - step) >= 2
), fits as (
    select *, (ss * dy - ds * sy) / (dd * ss - ds * ds) as slope, (dd * sy - ds * dy) / (dd * ss - ds * ds) as jump
    from moments
)
select route_id, n_days, mean_riders - slope * mean_day - jump * mean_step as base_level, slope, jump from fits
