"""Column expressions shared by the operators: key hashing and time parsing."""

from clickscope.functions.hashing import key_hash, salt
from clickscope.functions.time import (
    DAY_PART_LABELS,
    event_timestamp,
    time_feature_columns,
    with_time_features,
)

__all__ = [
    "DAY_PART_LABELS",
    "event_timestamp",
    "key_hash",
    "salt",
    "time_feature_columns",
    "with_time_features",
]
