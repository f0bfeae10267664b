"""Reference dates assumed by the sample tables and the SQL definitions."""

from datetime import date

from rxledger.functions.dates import Period

TODAY = date(2025, 12, 1)
PERIOD = Period(date(2025, 1, 1), date(2025, 6, 30))
EVALUATION_CUTOFF = date(2025, 7, 1)

# Keyed by plan parameter name.
PLAN_DATES = {
    "today": TODAY,
    "start": PERIOD.start,
    "end": PERIOD.end,
    "cutoff": EVALUATION_CUTOFF,
    "first_check": date(2025, 9, 1),
    "last_check": date(2026, 1, 1),
    "load_ends": (date(2025, 10, 1), date(2025, 11, 1), TODAY),
}
