select link_id || dir_code as link_direction, link_id, dir_code as direction_code, ref_in_id as reference_node_id,
       nref_in_id as nref_node_id, length_ft as length_feet, length_miles, st_name as street_name,
       st_nm_pref as street_name_prefix, st_typ_bef as street_type_before, st_nm_base as street_name_base,
       st_nm_suff as street_name_suffix, st_typ_aft as street_type_after, to_lanes, from_lanes,
       lane_cat as lane_category, phys_lanes as physical_lanes, expr_lane as express_lane, low_mblty as low_mobility,
       priorityrd as priority_road, func_class as functional_class, speed_cat as speed_category, bridge, tunnel, ramp,
       tollway, poiaccess as poi_access, contracc as controlled_access, roundabout, l_postcode as left_postcode,
       r_postcode as right_postcode
from (${edges_oriented})
