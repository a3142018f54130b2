with ends as (
    select link_id, unnest([from_node, to_node]) as node_id, unnest([false, true]) as arrives from (${directed_edges})
)
select node_id, count(*) filter (arrives) as in_edges, count(*) filter (not arrives) as out_edges,
       count(distinct link_id) as n_links,
       case when in_edges = 0 then 'no_entry' when out_edges = 0 then 'no_exit'
            else ['dead_end', 'through', 'junction'][least(n_links, 3)] end as kind
from ends
group by node_id
