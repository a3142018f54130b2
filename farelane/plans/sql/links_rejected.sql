select link_id,
       case when problem is not null then problem
            when ref_in_id is null or nref_in_id is null then 'no_node'
            when coalesce(dt, '') not in ('B', 'F', 'FWD', '1', 'T', 'REV', '2') then 'no_direction' end as reason,
       count(*) as n_rows
from (${links_decoded})
where reason is not null
group by all
