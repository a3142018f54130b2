with chains as (${road_chains})
select (select count(*) from road_links) as raw_rows,
       (select count(*) from (${links_normalized})) as normalized_rows,
       (select count(*) from chains) as chain_rows,
       (select count(distinct chain_id || dir_code) - count(distinct chain_id) from chains) as mixed_direction_chains
