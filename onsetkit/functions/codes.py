"""Item-code dictionaries and code-to-name mapping.

The item ids are those of the bedside-reading dictionary (``d_items``).  Two
dictionaries are kept because the binned features and the dense grid use
different lists; both are defaults that callers can replace after checking
codes and units against their own data.  The two temperature items (°F and °C)
are pooled without unit conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vital -> item ids used by the binned per-vital features; first match wins.
FEATURE_VITAL_ITEMS = {
    "heart_rate": [220045],
    "map": [220052],
    "sbp": [220179],
    "dbp": [220180],
    "resp_rate": [220210],
    "spo2": [220277],
    "temperature": [223761, 223762],
}

# Vital -> item ids used by the dense grid and the vital-mean pivot.
GRID_VITAL_ITEMS = {
    "heart_rate": [220045, 220046, 220047],
    "map": [220052, 220181, 225312],
    "sbp": [220179, 220050],
    "dbp": [220180, 220051],
    "resp_rate": [220210, 224688],
    "spo2": [220277, 220227],
    "temperature": [223761, 223762],
}

# Blood-pressure sources for the fused signal, best first: arterial line, then cuff.
ARTERIAL_SBP_ITEMS = [220050]
CUFF_SBP_ITEMS = [220179]
SBP_PLAUSIBLE_RANGE = (0, 300)


def all_codes(mapping: dict) -> list:
    seen = []
    for codes in mapping.values():
        for c in codes:
            if c not in seen:
                seen.append(c)
    return seen


def map_codes(code: Column | str, mapping: dict) -> Column:
    """Name of the first entry of ``mapping`` whose list holds ``code``, else NULL."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for name, codes in mapping.items():
        if not codes:
            continue
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")
