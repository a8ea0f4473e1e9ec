"""Column expressions shared by the operators: text parsing and vector math."""

from meridian.functions.text import (
    all_integer_tokens,
    decimal_tokens,
    integer_tokens,
    is_blank,
    tokens,
    vector_tokens_valid,
)
from meridian.functions.vectors import (
    euclidean_distance,
    invalid_reason,
    is_valid_vector,
    squared_distance,
    vector_divide,
    vector_text,
)

__all__ = [
    "all_integer_tokens",
    "decimal_tokens",
    "euclidean_distance",
    "integer_tokens",
    "invalid_reason",
    "is_blank",
    "is_valid_vector",
    "squared_distance",
    "tokens",
    "vector_divide",
    "vector_text",
    "vector_tokens_valid",
]
