select chain_id, name_norm, count(*) filter (dir_code = 'F') as n_forward, count(*) filter (dir_code = 'T') as n_reverse
from (${edges_chained})
group by all
having count(distinct dir_code) = 2
