"""Default report parameters."""

# Series and period for the yearly series report.
SERIES_ID = "PRS30006032"
PERIOD = "Q01"

# Indicator feed that the series is joined to.
INDICATOR = "population"
COUNTRY_CODE = "XAA"

# Inclusive year range for statistics and comparisons.
START_YEAR = 2013
END_YEAR = 2018
