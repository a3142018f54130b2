with edges as (${edges_oriented}),
settings as (select turn_limit, unnest([true, false]) as prefer_same_class from unnest([15, 30, 45, 60, 90]) as t(turn_limit)),
picks as (
    select turn_limit, prefer_same_class, link_id || dir_code as edge, next_link_id || next_dir_code as pick
    from settings join (${turns_of_edges}) on name_norm != '' or turn <= turn_limit
    qualify row_number() over (
        partition by turn_limit, prefer_same_class, link_id, dir_code
        order by if(prefer_same_class, same_fc, 0) desc, round(turn, 6), round(next_length, 4) desc,
                 next_link_id, next_dir_code) = 1
), usual as (select edge, pick as usual_pick from picks where turn_limit = 45 and prefer_same_class)
select turn_limit, prefer_same_class, count(pick) as n_linked,
       (select count(*) from edges) - count(distinct pick) as n_starts,
       count(pick) filter (pick is distinct from usual_pick) + (select count(*) from usual) - count(usual_pick) as n_changed
from settings left join picks using (turn_limit, prefer_same_class) left join usual using (edge)
group by turn_limit, prefer_same_class
