"""Column expressions shared by the operators and plans."""

from rollbook.functions.text import (
    conform_code,
    district_key,
    parse_school_code,
    trim_label,
)
from rollbook.functions.shares import role_total, rounded_share, safe_ratio

__all__ = [
    "conform_code",
    "district_key",
    "parse_school_code",
    "trim_label",
    "role_total",
    "rounded_share",
    "safe_ratio",
]
