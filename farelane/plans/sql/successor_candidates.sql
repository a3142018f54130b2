with edges as (${edges_oriented})
select link_id, dir_code, next_link_id, next_dir_code, round(turn, 3) as turn_angle, coalesce(same_fc, 0) as same_fc
from edges left join (select * from (${turns_of_edges}) where name_norm != '' or turn <= 45) using (link_id, dir_code)
