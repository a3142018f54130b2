-- Each row of a table of edges with its best successor.
select edges.*, next_link_id, next_dir_code
from edges left join (select * from (${turns_of_edges}) where name_norm != '' or turn <= 45) using (link_id, dir_code)
qualify row_number() over (
    partition by link_id, dir_code
    order by same_fc desc, round(turn, 6), round(next_length, 4) desc, next_link_id, next_dir_code) = 1
