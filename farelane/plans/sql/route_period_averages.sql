with counts as (
    select *, route_id in ('A13', 'S87', 'U43', 'U52', 'W64') as is_pilot, service_date < '2023-09-24' as is_pre
    from total_ridership
), categorized as (
    select *, case when is_pre and is_fare_free = 0 and not is_pilot then 'Non-Affected Pre-Free'
                   when not is_pre and is_fare_free = 0 and not is_pilot then 'Non-Affected Post-Free'
                   when is_pre and is_fare_free = 0 and is_pilot then 'Affected Pre-Free'
                   when not is_pre and is_fare_free = 1 then 'Affected Post-Free' end as category
    from counts
)
select category, route_id,
       cast(sign(sum(riders)) * ((200 * abs(sum(riders)) + count(riders)) // nullif(2 * count(riders), 0)) as double)
           / 100 as avg_ridership,
       is_fare_free
from categorized
where category is not null
group by all
