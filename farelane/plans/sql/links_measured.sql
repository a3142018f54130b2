-- The distinct usable links with their lengths on the Lambert conic of EPSG:6539.
with earth as (select 1 / 298.257222101 as f, sqrt(f * (2 - f)) as e, [radians(41 + 2 / 60), radians(40 + 40 / 60)] as lats),
parallels as (
    select e, [cos(p) / sqrt(1 - (e * sin(p)) ** 2) for p in lats] as m,
           [tan(pi() / 4 - p / 2) * ((1 + e * sin(p)) / (1 - e * sin(p))) ** (e / 2) for p in lats] as t
    from earth
), cone as (
    select e, ln(m[1] / m[2]) / ln(t[1] / t[2]) as n, m[1] / (n * t[1] ** n) * 6378137 * 3937 / 1200 as radius from parallels
), usable as (
    select distinct on (link_id) *, (select cone from cone) as c from (${links_decoded}) where problem is null
), polar as (
    select *, [[[c.radius * (tan(pi() / 4 - radians(p[2]) / 2)
                             * ((1 + c.e * sin(radians(p[2]))) / (1 - c.e * sin(radians(p[2])))) ** (c.e / 2)) ** c.n,
                 c.n * radians(p[1] + 74 - if(p[1] > 106, 360, 0))] for p in piece] for piece in pieces] as rays
    from usable
), planar as (
    select *, [[[r[1] * sin(r[2]), r[1] * cos(r[2])] for r in piece] for piece in rays] as plane from polar
)
select * exclude (c, rays, plane),
       coalesce(list_sum(flatten([[list_distance(piece[i], piece[i + 1]) for i in range(1, len(piece))]
                                  for piece in plane])), 0) as length_ft,
       length_ft / 5280 as length_miles
from planar
