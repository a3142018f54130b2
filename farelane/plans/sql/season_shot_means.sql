select season, count(*) as n_rows, avg(pct_3_10) as short_range, avg(pct_10_16) + avg(pct_16_3p) as mid_range,
       avg(pct_3p) as three_point
from (${shooting_filled})
group by season
