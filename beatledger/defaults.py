"""Default analysis parameters. Jobs accept overrides as keyword arguments."""

from datetime import date

# Offence codes classified as violent: homicide, sexual assault and robbery.
VIOLENT_CODES = tuple("""
    0110 0130 0261 0262 0263 0264 0265 0266 0271 0272 0273 0274 0275 0281 0291 0312
    0313 031A 031B 0320 0325 0326 0330 0331 0334 0337 033A 033B 0340 1753 1754
    """.split())

# Last day of the earlier administration; the whole day is included in the "before" period.
CUTOFF_DATE = date(2011, 5, 16)

# Stored year values used to rank blocks and to compare yearly trends, respectively.
HOTSPOT_YEARS = (2017, 2018, 2019)
TREND_YEARS = (2015, 2016, 2017, 2018, 2019)

# Number of lagged weekly counts used as forecast features, and fraction of rows used for training.
LAGS = 5
TRAIN_FRACTION = 0.75

SEED = 42

# Compare statistics at this precision so that floating-point noise does not break ties.
DECIMALS = 9
