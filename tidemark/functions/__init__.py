"""Column-level building blocks: cleaning, time, arithmetic and encoding."""

from tidemark.functions.scalars import (
    breach_fixed,
    breach_sigma,
    finite,
    number,
    parse_day,
    percent_encode,
    rate_of_change,
    ratio,
    round_half_even,
    utc_day,
    utc_text,
)

__all__ = [
    "breach_fixed",
    "breach_sigma",
    "finite",
    "number",
    "parse_day",
    "percent_encode",
    "rate_of_change",
    "ratio",
    "round_half_even",
    "utc_day",
    "utc_text",
]
