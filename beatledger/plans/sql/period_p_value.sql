-- uses: overall_test
SELECT $two_sided_p AS p FROM overall_test
