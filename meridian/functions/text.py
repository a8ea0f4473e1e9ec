"""Column expressions that tokenise and parse the project's text formats.

All of them are built-in Spark expressions (regular expressions, higher-order
array functions, casts), so they run inside whole-stage code generation on the
JVM with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by runs of spaces and tabs; anything else is part of a token.
TOKEN_PATTERN = r"[^ \t]+"
# A node id: ASCII digits, optionally after one '-'.
INTEGER_TOKEN = r"^-?[0-9]+$"
# A decimal number: optional sign, digits, optional point and fraction, optional E exponent.
DECIMAL_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def tokens(line: Column | str) -> Column:
    """Split a line on runs of spaces and tabs, ignoring leading and trailing ones."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of spaces and tabs."""
    line = F.col(line) if isinstance(line, str) else line
    return ~line.rlike(TOKEN_PATTERN)


def all_integer_tokens(toks: Column) -> Column:
    """True when every token is a decimal integer that fits in a BIGINT."""
    return F.forall(toks, lambda t: t.rlike(INTEGER_TOKEN) & t.try_cast("bigint").isNotNull())


def first_bad_integer_token(toks: Column) -> Column:
    """The first token that is not a BIGINT, or null."""
    bad = F.filter(toks, lambda t: ~(t.rlike(INTEGER_TOKEN) & t.try_cast("bigint").isNotNull()))
    return F.try_element_at(bad, F.lit(1))


def integer_tokens(toks: Column) -> Column:
    """Cast a list of validated integer tokens to ARRAY<BIGINT>."""
    return F.transform(toks, lambda t: t.cast("bigint"))


def finite_decimal(t: Column) -> Column:
    """True when a token is a decimal number whose double value is finite."""
    v = t.try_cast("double")
    return t.rlike(DECIMAL_TOKEN) & v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def vector_tokens_valid(toks: Column, dim: int) -> Column:
    """True when a line has exactly ``dim`` tokens, each a finite decimal number."""
    return (F.size(toks) == F.lit(dim)) & F.forall(toks, finite_decimal)


def decimal_tokens(toks: Column) -> Column:
    """Cast validated decimal tokens to ARRAY<DOUBLE> (Java's correctly rounded parse)."""
    return F.transform(toks, lambda t: t.cast("double"))
