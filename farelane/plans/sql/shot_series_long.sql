select season, season_order, unnest(['Short-Range', 'Mid-Range', '3-Pointer']) as shot_type,
       unnest([short_range, mid_range, three_point]) as shot_share
from (${study_seasons}) left join (${season_shot_means}) using (season)
