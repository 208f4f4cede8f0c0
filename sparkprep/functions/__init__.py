"""Column functions: parse dirty text into typed values without raising."""

from sparkprep.functions.parsing import (
    AMOUNT_SHAPE,
    DATE_SHAPE,
    LOWER_ID_PATTERN,
    MIXED_ID_PATTERN,
    TIMESTAMP_SHAPE,
    finite,
    matches,
    parse_amount,
    parse_date,
    parse_timestamp,
    runtime_minutes,
    timestamp_text,
    wall_clock,
)
from sparkprep.functions.rows import apply_rows

__all__ = [
    "AMOUNT_SHAPE",
    "apply_rows",
    "DATE_SHAPE",
    "LOWER_ID_PATTERN",
    "MIXED_ID_PATTERN",
    "TIMESTAMP_SHAPE",
    "finite",
    "matches",
    "parse_amount",
    "parse_date",
    "parse_timestamp",
    "runtime_minutes",
    "timestamp_text",
    "wall_clock",
]
