"""Column expressions: pure functions from Columns to a Column, all JVM-side."""

from tidemark.functions.scores import emotion_of, nan_to_null, signed_confidence
from tidemark.functions.text import (
    WHITESPACE,
    clean_selftext,
    compose_text,
    contains_word,
    strip_space,
)
from tidemark.functions.time import (
    ceil_time,
    epoch_micros,
    epoch_seconds,
    floor_time,
    from_epoch_micros,
    from_epoch_seconds,
)

__all__ = [
    "WHITESPACE",
    "ceil_time",
    "clean_selftext",
    "compose_text",
    "contains_word",
    "emotion_of",
    "epoch_micros",
    "epoch_seconds",
    "floor_time",
    "from_epoch_micros",
    "from_epoch_seconds",
    "nan_to_null",
    "signed_confidence",
    "strip_space",
]
