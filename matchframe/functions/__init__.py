"""Column-level helpers built only from Spark SQL built-in functions."""

from matchframe.functions.parse import (
    epoch_to_timestamp,
    kickoff_from_text,
    to_number,
    trim_name,
)
from matchframe.functions.scalar import clip, confidence_label, is_true, safe_reciprocal

__all__ = [
    "clip",
    "confidence_label",
    "epoch_to_timestamp",
    "is_true",
    "kickoff_from_text",
    "safe_reciprocal",
    "to_number",
    "trim_name",
]
