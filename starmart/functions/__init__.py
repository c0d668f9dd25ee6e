"""Column expressions for cleaning and scoring application lines."""

from starmart.functions.hiring import (
    band_rank, hired_flag, hired_label, mean_half_up, rate_pct,
    yoe_band_bins, yoe_band_case,
)
from starmart.functions.parse import (
    coerce_int, date_key, parse_iso_date, parse_number, utc_date,
)
from starmart.functions.text import (
    clean_text, is_missing, is_padded, normalize_country, strip, stripped_or_null, title_case,
)

__all__ = [
    "band_rank", "clean_text", "coerce_int", "date_key", "hired_flag", "hired_label",
    "is_missing", "is_padded", "mean_half_up", "normalize_country", "parse_iso_date",
    "parse_number", "rate_pct", "strip", "stripped_or_null", "title_case",
    "utc_date", "yoe_band_bins", "yoe_band_case",
]
