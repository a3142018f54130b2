with recursive edges as (${edges_oriented}), successors as (${successors_of_edges}),
walks as (
    select link_id || ' ' || dir_code as seed, 1 as seq, link_id, dir_code, [link_id || dir_code] as passed
    from (${seeds_of_successors})
    union all
    select seed, seq + 1, next_link_id, next_dir_code, list_append(passed, next_link_id || next_dir_code)
    from walks join successors using (link_id, dir_code)
    where not list_contains(passed, next_link_id || next_dir_code)
), steps as (select seed, seq, edges.* from walks join edges using (link_id, dir_code)),
ids as (
    select seed, sha256(arg_min(from_node, seq) || '-' || string_agg(link_id, '-' order by seq)) as chain_id
    from steps
    group by seed
    qualify seed = min(seed) over (partition by chain_id)
)
select * from ids join steps using (seed)
