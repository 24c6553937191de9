-- uses: rates
SELECT ward, month, n_before, n_after, rate_before, rate_after, diff FROM rates
