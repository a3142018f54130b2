with samples as (
    select [pos, shot_type] as subject, era = 'early' as is_first, share as value
    from (${shares_by_shot_type}) join (${study_seasons}) using (season)
)
select subject[1] as pos, subject[2] as shot_type, n1 as n_early, n2 as n_late, mean1 as mean_early, mean2 as mean_late,
       t_statistic, df, reported_p as p_value
from (${welch_of_samples})
