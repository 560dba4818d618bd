"""Column expressions shared by the operators: all built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from riskloom.functions.text import strip_ws, clean_id, is_placeholder_id, PLACEHOLDER_IDS
from riskloom.functions.numeric import nan_to_null, clean_outcome, parse_double, parse_int
from riskloom.functions.timeparse import parse_start, is_iso_start
from riskloom.functions.clinical import (
    PERMITTED_BOUNDS, VITAL_RANGES, AGE_BANDS, HEMOGLOBIN_RANGES,
    age_band, age_band_order, hemoglobin_range, range_flag,
)

__all__ = [
    "strip_ws", "clean_id", "is_placeholder_id", "PLACEHOLDER_IDS",
    "nan_to_null", "clean_outcome", "parse_double", "parse_int",
    "parse_start", "is_iso_start",
    "PERMITTED_BOUNDS", "VITAL_RANGES", "AGE_BANDS", "HEMOGLOBIN_RANGES",
    "age_band", "age_band_order", "hemoglobin_range", "range_flag",
]
