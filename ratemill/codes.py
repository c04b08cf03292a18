"""Reference codes and thresholds used by the business rules."""

# The home countries, as (country code, name, currency code).
HOME_COUNTRIES = (
    ("EGY", "Egypt", "EGP"),
    ("SAU", "Saudi Arabia", "SAR"),
    ("ARE", "United Arab Emirates", "AED"),
    ("QAT", "Qatar", "QAR"),
    ("KWT", "Kuwait", "KWD"),
)
HOME_CURRENCIES = tuple(currency for _, _, currency in HOME_COUNTRIES)

# Report column name -> provider code for the three main indicators.
MAIN_INDICATORS = {
    "gdp": "NY.GDP.MKTP.CD",
    "unemployment": "SL.UEM.TOTL.ZS",
    "inflation": "FP.CPI.TOTL.ZG",
}

# Source identifier for rates fetched from the rate provider.
RATE_SOURCE = "open_exchange_rates"

# Provider country names that start with one of these prefixes are normalised to that prefix.
SHORT_COUNTRY_NAMES = ("Egypt",)

# Years outside this range are data entry errors. The range also limits the length of every cleaned
# series, so one country's series can safely be processed in a single task.
FIRST_YEAR = 1900
LAST_YEAR = 2100
YEAR_SPAN = LAST_YEAR - FIRST_YEAR + 1
MONTH_SPAN = 12 * YEAR_SPAN

# Minimum yearly depreciation, in percent, that counts as a large devaluation.
LARGE_DEVALUATION_PCT = 15
