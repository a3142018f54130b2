select *, if(season_order <= 4, 'early', 'late') as era
from (values ('1996-97', 1), ('2000-2001', 2), ('2004-2005', 3), ('2008-2009', 4),
             ('2011-2012', 5), ('2015-2016', 6), ('2020-2021', 7), ('2023-2024', 8)) as seasons(season, season_order)
