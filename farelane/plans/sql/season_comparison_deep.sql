with shares as (
    select season, unnest(['Short-Range Shots', 'Mid-Range Shots', 'Three-Pointers']) as shot_type,
           unnest([short_range, mid_range, three_point]) as share
    from (values ('2000-2001'), ('2008-2009'), ('2015-2016'), ('2023-2024')) as seasons(season)
    left join (${season_shot_means}) using (season)
)
select shot_type, max(share) filter (season = '2000-2001') as season_2000,
       max(share) filter (season = '2008-2009') as season_2008, season_2008 - season_2000 as diff_2000_2008,
       max(share) filter (season = '2015-2016') as season_2015, season_2015 - season_2008 as diff_2008_2015,
       max(share) filter (season = '2023-2024') as season_2023, season_2023 - season_2015 as diff_2015_2023,
       season_2023 - season_2000 as total_difference
from shares
group by shot_type
