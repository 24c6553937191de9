-- The two-sided p-value of the columns t and df, by the finite series for whole degrees of
-- freedom in Abramowitz and Stegun, 26.7.3 and 26.7.4. For a large t, subtracting it from 1
-- would lose all digits, so the terms that it leaves out are summed instead.
if(abs(t) > 3, 0, 1 - (df % 2) * 2 / pi() * atan(abs(t) / sqrt(abs(df))))
+ if(abs(t) > 3, 1, -1) * abs(t) / sqrt(df + t * t) * coalesce(list_sum(list_transform(
    if(abs(t) > 3, range(df, 10 * df + 80, 2), range(df % 2, df - 1, 2)),
    lambda j: exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1) - lgamma(0.5))
        * pow(df / (df + t * t), j / 2)
)), 0)
