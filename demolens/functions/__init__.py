"""Column expressions shared by every job: brackets, shares, levels, dates and names."""

from demolens.functions.brackets import (
    BRACKETS,
    GENDERS,
    SOURCES,
    age_share,
    bracket_of_age,
    bracket_position,
    bracket_table,
    neighbour_rating,
    own_class_share,
)
from demolens.functions.numeric import above_level, nan_to_null, round6, safe_ratio
from demolens.functions.dates import (
    month_end_micros,
    period_of,
    report_file_for_period,
    report_period,
    utc_day,
)
from demolens.functions.names import (
    app_segment_bracket,
    extract_app_bundle,
    segment_fields,
    segment_name,
)

__all__ = [
    "BRACKETS",
    "GENDERS",
    "SOURCES",
    "above_level",
    "app_segment_bracket",
    "age_share",
    "bracket_of_age",
    "bracket_position",
    "bracket_table",
    "extract_app_bundle",
    "month_end_micros",
    "nan_to_null",
    "neighbour_rating",
    "own_class_share",
    "period_of",
    "report_file_for_period",
    "report_period",
    "round6",
    "safe_ratio",
    "segment_fields",
    "segment_name",
    "utc_day",
]
