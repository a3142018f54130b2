-- Every way to continue on one street, at any angle, in a table of edges.
select a.link_id, a.dir_code, a.name_norm, b.link_id as next_link_id, b.dir_code as next_dir_code,
       least(abs(a.bearing_deg - b.bearing_deg), 360 - abs(a.bearing_deg - b.bearing_deg)) as turn,
       if(a.func_class = b.func_class, 1, 0) as same_fc, b.length_ft as next_length
from edges as a
join edges as b on b.from_node = a.to_node and b.name_norm = a.name_norm
where b.link_id != a.link_id and b.to_node != a.from_node
