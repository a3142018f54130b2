select case grouping(l_postcode, func_class) when 0 then 'postcode_class' when 1 then 'postcode' when 2 then 'class'
            else 'all' end as grain,
       l_postcode, func_class, count(*) as n_links, count(distinct name_norm) filter (name_norm != '') as n_streets,
       sum(length_miles) as miles, coalesce(sum(length_miles) filter (name_norm = ''), 0) as unnamed_miles
from (${links_measured})
group by cube (l_postcode, func_class)
having n_links > 0
