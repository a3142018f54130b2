with latest as (
    select * from road_link_updates
    qualify row_number() over (partition by link_id order by published_at desc, update_id desc) = 1
)
select distinct * from road_links anti join latest using (link_id)
union all
select * exclude (update_id, change_type, published_at) from latest where change_type != 'DELETE'
