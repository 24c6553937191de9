-- uses: overall_test
SELECT n1 AS n_before, n2 AS n_after, t, df FROM overall_test
