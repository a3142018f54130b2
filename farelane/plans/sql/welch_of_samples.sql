-- Welch's test per subject of a table samples(subject, is_first, value). The p-value is the regularized incomplete
-- beta function, by its continued fraction.
with moments as (
    select subject,
           count(value) filter (is_first) as n1, count(value) filter (not is_first) as n2,
           avg(value) filter (is_first) as mean1, avg(value) filter (not is_first) as mean2,
           var_samp(value) filter (is_first) / n1 as e1, var_samp(value) filter (not is_first) / n2 as e2
    from samples
    group by subject
), statistics as (
    select *, nullif(e1 + e2, 0) as e, (mean1 - mean2) / sqrt(e) as t_statistic,
           e * e / (e1 * e1 / (n1 - 1) + e2 * e2 / (n2 - 1)) as df
    from moments
), beta as (
    select *, abs(t_statistic) > 1.5 as in_tail,
           if(in_tail, df / 2, 0.5) as a, if(in_tail, 0.5, df / 2) as b,
           if(in_tail, df, t_statistic ** 2) / (df + t_statistic ** 2) as x
    from statistics
), fraction as (
    select *, list_reduce(
        [if(k % 2 = 0, (k // 2) * (b - k // 2), -(a + k // 2) * (a + b + k // 2)) * x / ((a + k - 1) * (a + k))
         for k in range(600, 0, -1)],
        lambda rest, term: term / (1 + rest)) as tail
    from beta
)
select *, x ** a * (1 - x) ** b * exp(lgamma(a + b) - lgamma(a) - lgamma(b)) / a / (1 + tail) as area,
       if(in_tail, area, 1 - area) as p_value, if(p_value < 1e-12, 1e-12, p_value) as reported_p
from fraction
