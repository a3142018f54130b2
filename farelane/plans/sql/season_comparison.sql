select shot_type, season_2000, season_2023, total_difference as difference from (${season_comparison_deep})
