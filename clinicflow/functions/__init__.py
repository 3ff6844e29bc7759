"""Reusable column expressions (all built-in Spark functions)."""

from clinicflow.functions.labels import (
    DEFAULT_AGE_BANDS,
    OTHER_BAND,
    SENIOR_AGE,
    age_band,
    ratio_half_up,
    senior_flag,
)
from clinicflow.functions.parsing import (
    day_file_date,
    delivered_file_date,
    file_name,
    header_fields,
    inferred_type,
    parse_age,
    parse_iso_date,
)

__all__ = [
    "DEFAULT_AGE_BANDS",
    "OTHER_BAND",
    "SENIOR_AGE",
    "age_band",
    "day_file_date",
    "delivered_file_date",
    "file_name",
    "header_fields",
    "inferred_type",
    "parse_age",
    "parse_iso_date",
    "ratio_half_up",
    "senior_flag",
]
