"""Reusable column expressions: key normalisation and fiscal-calendar arithmetic."""

from basketry.functions.fiscal import (
    day_of_fiscal_year,
    fiscal_fields,
    fiscal_year_of,
    fiscal_year_start,
    python_fiscal_year_start,
    utc_date,
    utc_midnight,
    weeks_before,
)
from basketry.functions.keys import card_key, in_sentinels, outlet_key_int, region_matches

__all__ = [
    "card_key",
    "day_of_fiscal_year",
    "fiscal_fields",
    "fiscal_year_of",
    "fiscal_year_start",
    "in_sentinels",
    "outlet_key_int",
    "python_fiscal_year_start",
    "region_matches",
    "utc_date",
    "utc_midnight",
    "weeks_before",
]
