with edges as (${edges_oriented}), successors as (${successors_of_edges})
select * from (${seeds_of_successors})
