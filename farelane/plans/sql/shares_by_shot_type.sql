select season, pos, unnest(['Short-Range', 'Mid-Range', '3-Pointer']) as shot_type,
       unnest([pct_3_10, pct_10_16 + pct_16_3p, pct_3p]) as share
from (${shooting_filled})
