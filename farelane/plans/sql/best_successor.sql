with edges as (${edges_oriented})
select link_id, dir_code, name_norm, next_link_id, next_dir_code from (${successors_of_edges})
