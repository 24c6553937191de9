-- uses: events, period_lengths
SELECT ward, month, period, count(*) / years AS rate
FROM events
JOIN period_lengths USING (period)
GROUP BY ward, month, period, years
