select chain_id, seq, name_norm, link_id, dir_code, from_node, to_node from (${edges_chained})
