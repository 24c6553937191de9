-- The offence codes that count as violent.
SELECT unnest([
    '0110', '0130', '0261', '0262', '0263', '0264', '0265', '0266', '0271', '0272', '0273',
    '0274', '0275', '0281', '0291', '0312', '0313', '031A', '031B', '0320', '0325', '0326',
    '0330', '0331', '0334', '0337', '033A', '033B', '0340', '1753', '1754'
]) AS code
