select link_id, dir_code, count(chain_id) as n_chains, ['lost', 'single', 'shared'][least(n_chains, 2) + 1] as coverage,
       min(chain_id) as first_chain_id
from (${directed_edges}) left join (${road_chains}) using (link_id, dir_code)
group by link_id, dir_code
