"""Column expressions: all built from Spark SQL functions, so they run inside
whole-stage code generation with no Python in the data path."""
from tallyrate.functions.numeric import (
    bounded_rate,
    parse_decimal_text,
    percent_of,
    rate_from_text,
    round_half_away,
)
from tallyrate.functions.text import (
    contains_ci,
    csv_fields,
    drop_bom,
    fold_name,
    is_blank,
    plan_label,
    split_lines,
    strip_ws,
    title_case,
)

__all__ = [
    "bounded_rate",
    "contains_ci",
    "csv_fields",
    "drop_bom",
    "fold_name",
    "is_blank",
    "parse_decimal_text",
    "percent_of",
    "plan_label",
    "rate_from_text",
    "round_half_away",
    "split_lines",
    "strip_ws",
    "title_case",
]
