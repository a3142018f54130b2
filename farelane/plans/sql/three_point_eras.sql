select era, cast(count(three_point) as int) as n_seasons, avg(three_point) as era_mean,
       max(three_point) filter (season in ('2008-2009', '2023-2024'))
           - max(three_point) filter (season in ('2000-2001', '2011-2012')) as era_change
from (${study_seasons}) left join (${season_shot_means}) using (season)
group by era
