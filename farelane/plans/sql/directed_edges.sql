select link_id, dir_code, from_node, to_node, name_norm, func_class, length_ft from (${edges_oriented})
