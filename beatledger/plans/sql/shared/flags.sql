-- The words that a flag may be written as.
SELECT unnest(['true', 't', 'yes', 'y', '1']) AS word, true AS meaning
UNION ALL
SELECT unnest(['false', 'f', 'no', 'n', '0']), false
