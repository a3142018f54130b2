select chain_id, seq, link_id, dir_code,
       coalesce(sum(length_ft) over (chain rows between unbounded preceding and 1 preceding), 0) as start_ft,
       sum(length_ft) over chain as end_ft, sum(length_ft) over (partition by chain_id) as chain_ft
from (${edges_chained})
window chain as (partition by chain_id order by seq)
