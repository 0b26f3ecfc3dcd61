"""Default parameters for the predefined jobs."""

from datetime import date

FEATURED_PRODUCT = "Guincho Tarumim 215"
FORECAST_PRODUCT = "Sonda Maravela 640"

# Models are trained on all data through the end of this month and evaluated on later data.
LAST_TRAINING_MONTH = date(2025, 12, 1)
FIRST_TEST_DAY = date(2026, 1, 1)
