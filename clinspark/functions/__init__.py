"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from clinspark.functions.text import (
    code_lookup,
    decimal_text,
    title_label,
    subject_id,
    subject_id_joined,
    test_code,
)
from clinspark.functions.numeric import (
    change_from_baseline,
    clamp_min,
    coerce_numeric,
    nan_to_null,
    percent_change,
    round_half_even,
    truncate_to_long,
)
from clinspark.functions.dates import (
    age_at_admission,
    age_completed_years,
    age_fractional,
    iso_date_part,
    iso_date_text,
    length_of_stay_days,
    parse_date,
    parse_timestamp,
    weekend_flag,
)

__all__ = [
    "age_at_admission",
    "age_completed_years",
    "age_fractional",
    "change_from_baseline",
    "clamp_min",
    "code_lookup",
    "coerce_numeric",
    "decimal_text",
    "iso_date_part",
    "iso_date_text",
    "title_label",
    "length_of_stay_days",
    "nan_to_null",
    "parse_date",
    "parse_timestamp",
    "percent_change",
    "round_half_even",
    "subject_id",
    "subject_id_joined",
    "test_code",
    "truncate_to_long",
    "weekend_flag",
]
