-- uses: overall_test
SELECT mean_diff FROM overall_test
