select player_id, season, coalesce(columns('^(player_name|team|pos)$'), '0') as "\0",
       coalesce(columns('^(age|games|minutes_played)$'), 0) as "\0",
       coalesce(nullif(columns('^pct_.*'), cast('NaN' as double)), 0) as "\0"
from player_shooting
