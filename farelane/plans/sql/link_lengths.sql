select link_id, length_ft, length_miles from (${links_measured})
