-- The start edges in a table of edges with their successors.
with unpicked as (
    select link_id, dir_code, name_norm from successors except select next_link_id, next_dir_code, name_norm from successors
)
select *, 'no_predecessor' as reason from unpicked
union all
select link_id, dir_code, name_norm, 'fallback'
from successors anti join unpicked using (name_norm)
qualify row_number() over (partition by name_norm order by link_id, dir_code) = 1
