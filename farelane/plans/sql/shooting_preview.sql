select row_number() over (
           partition by season
           order by player_id, player_name, team, pos, age, games, minutes_played,
                    pct_3_10, pct_10_16, pct_16_3p, pct_3p)::int as row_no,
       *
from player_shooting
qualify row_no <= 5
