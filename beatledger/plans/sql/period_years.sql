-- uses: period_lengths
SELECT period, years FROM period_lengths
