"""Clinical constants and the flag expressions built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null

# Permitted (min, max) of the eight numeric entry fields; both ends allowed.
PERMITTED_BOUNDS = {
    "AGE": (0.0, 100.0),
    "BMI": (10.0, 60.0),
    "Hemoglobin": (5.0, 22.0),
    "Systolic_BP": (80.0, 220.0),
    "Diastolic_BP": (40.0, 130.0),
    "Heart_Rate": (40.0, 180.0),
    "Respiratory_Rate": (8.0, 40.0),
    "LOS": (0.0, 60.0),
}

# Normal (low, high) ranges of the vital signs; both ends are "within".
VITAL_RANGES = {
    "BMI": (18.5, 24.9),
    "Systolic_BP": (90.0, 120.0),
    "Diastolic_BP": (60.0, 80.0),
    "Heart_Rate": (60.0, 100.0),
    "Respiratory_Rate": (12.0, 20.0),
}

# Hemoglobin normal range in g/dL by the first letter of the lower-cased,
# untrimmed gender; any other value (including null) gets the wide range.
HEMOGLOBIN_RANGES = {
    "female": ("f", 12.1, 15.1),
    "male": ("m", 13.8, 17.2),
    "other": (None, 12.0, 17.5),
}

# Right-closed age bands (lo, hi] with their labels, in display order.
AGE_BANDS = [
    (0.0, 30.0, "0-30"),
    (30.0, 45.0, "31-45"),
    (45.0, 60.0, "46-60"),
    (60.0, 75.0, "61-75"),
    (75.0, 90.0, "76-90"),
]


def age_band(col: Column | str = "AGE", bands=AGE_BANDS) -> Column:
    """Band label for an age, or null outside every band."""
    a = nan_to_null(col)
    expr = None
    for lo, hi, label in bands:
        cond = (a > lo) & (a <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band_order(col: Column | str = "AGE", bands=AGE_BANDS) -> Column:
    """1-based position of the age's band, or null."""
    a = nan_to_null(col)
    expr = None
    for i, (lo, hi, _label) in enumerate(bands, start=1):
        cond = (a > lo) & (a <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def hemoglobin_group(gender: Column | str = "GENDER") -> Column:
    """'female', 'male' or 'other' from the lower-cased, untrimmed gender."""
    g = F.lower(F.col(gender) if isinstance(gender, str) else gender)
    return (F.when(g.startswith("f"), "female")
            .when(g.startswith("m"), "male")
            .otherwise("other"))


def hemoglobin_range(gender: Column | str = "GENDER") -> tuple[Column, Column]:
    """(low, high) normal hemoglobin for the row's gender."""
    grp = hemoglobin_group(gender)
    low = F.when(grp == "female", HEMOGLOBIN_RANGES["female"][1]) \
        .when(grp == "male", HEMOGLOBIN_RANGES["male"][1]) \
        .otherwise(HEMOGLOBIN_RANGES["other"][1])
    high = F.when(grp == "female", HEMOGLOBIN_RANGES["female"][2]) \
        .when(grp == "male", HEMOGLOBIN_RANGES["male"][2]) \
        .otherwise(HEMOGLOBIN_RANGES["other"][2])
    return low.cast("double"), high.cast("double")


def range_flag(value: Column, low, high, below="below", within="within",
               above="above") -> Column:
    """Three-way flag of a value against an inclusive range; null for a
    null or NaN value."""
    v = nan_to_null(value)
    return (F.when(v < low, below)
            .when(v > high, above)
            .when(v.isNotNull(), within))


def bound_violations(bounds=PERMITTED_BOUNDS, present=None) -> Column:
    """Array of field names whose non-null value is outside its permitted
    bounds, in the order of ``bounds``.  Fields absent from the table
    (``present`` given) are skipped."""
    parts = []
    for name, (lo, hi) in bounds.items():
        if present is not None and name not in present:
            continue
        v = nan_to_null(name)
        parts.append(F.when((v < lo) | (v > hi), F.lit(name)))
    if not parts:
        return F.array().cast("array<string>")
    return F.filter(F.array(*parts), lambda x: x.isNotNull())
