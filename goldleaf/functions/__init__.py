"""Column-level functions: cleansing, classification and date arithmetic."""

from goldleaf.functions.classify import (
    classify,
    salary_band,
    salary_band_inclusive,
    threshold_flag,
    value_tier,
)
from goldleaf.functions.text import (
    clean_region,
    clean_status,
    normalize_domain,
    normalize_phone,
    parse_amount,
    parse_decimal_amount,
    parse_decimal_text,
    parse_ymd_date,
    standardize,
    strip_whitespace,
    trim_spaces,
)

__all__ = [
    "classify", "salary_band", "salary_band_inclusive", "threshold_flag", "value_tier",
    
    "clean_region", "clean_status", "normalize_domain", "normalize_phone", "parse_amount",
    "parse_decimal_amount", "parse_decimal_text", "parse_ymd_date", "standardize",
    "strip_whitespace", "trim_spaces",
]
