with samples as (
    select 'all' as subject, era = 'early' as is_first, three_point as value
    from (${study_seasons}) left join (${season_shot_means}) using (season)
)
select cast(n1 as int) as n_early, cast(n2 as int) as n_late, t_statistic, df, p_value from (${welch_of_samples})
