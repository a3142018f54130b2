select 'total_ridership' as table_name, * from total_ridership
union all
select 'paid_ridership', * from paid_ridership
