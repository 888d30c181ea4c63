"""Column expressions: text cleaning, durations, calendar parts, status rules, mappings."""

from paddock.functions.dates import age_in_years, date_key, days_between, decade_of_year, iso_day_of_week
from paddock.functions.durations import duration_to_ms
from paddock.functions.text import clean_text, fill_default, full_name, map_values, standardize_values

__all__ = [
    "age_in_years", "clean_text", "date_key",
    "days_between", "decade_of_year", "duration_to_ms", "fill_default",
    "full_name", "iso_day_of_week", "map_values", "standardize_values",
]
