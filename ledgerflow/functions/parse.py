"""Reading raw field text as numbers and labels, without ever failing a row.

Delivered lines carry every field as text, and any field may be malformed. These
expressions follow one explicit grammar instead of the session's cast rules, so
results do not depend on ANSI mode and a bad value becomes NULL rather than an
error. All of them are built-in Spark expressions and stay inside code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
# A decimal or exponent number: 12, 12.5, .5, 5., 1e3, -2.5E-4.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Special double values as the JVM writes them.
NAN_TEXT = r"^[+-]?NaN\z"
POS_INF_TEXT = r"^[+]?Infinity\z"
NEG_INF_TEXT = r"^-Infinity\z"
# Integer zero in any spelling: 0, -0, +000.
ZERO_TEXT = r"^[+-]?0+\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_int_text(col) -> Column:
    """True when the text is an optionally signed run of digits; NULL for NULL."""
    return _c(col).rlike(INT_TEXT)


def is_number_text(col) -> Column:
    """True when the text is a finite decimal or exponent number."""
    return _c(col).rlike(NUMBER_TEXT)


def is_special_text(col) -> Column:
    """True when the text is NaN, Infinity or -Infinity."""
    c = _c(col)
    return c.rlike(NAN_TEXT) | c.rlike(POS_INF_TEXT) | c.rlike(NEG_INF_TEXT)


def int32_of(col) -> Column:
    """Integer text within 32 bits as int, else NULL ('12.5', '1e3', '2147483648' give NULL)."""
    c = _c(col)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def int64_of(col) -> Column:
    """Integer text within 64 bits as bigint, else NULL."""
    c = _c(col)
    return F.when(c.rlike(INT_TEXT), c.try_cast("bigint"))


def double_of(col) -> Column:
    """Decimal or exponent text, NaN or Infinity as double; anything else NULL."""
    c = _c(col)
    return (
        F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
        .when(c.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(c.rlike(POS_INF_TEXT), F.lit(float("inf")))
        .when(c.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def finite(col) -> Column:
    """True when a double is neither NaN nor infinite; NULL for NULL."""
    c = _c(col)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_double_of(col) -> Column:
    """The text as a finite double, else NULL."""
    v = double_of(col)
    return F.when(finite(v), v)


def label_of(col) -> Column:
    """Label text: integer 0 is false, any other integer true, other text NULL."""
    c = _c(col)
    return F.when(c.rlike(INT_TEXT), ~c.rlike(ZERO_TEXT))


def label_or_word_of(col) -> Column:
    """Like label_of, and also 'true'/'false' in any case."""
    c = _c(col)
    low = F.lower(c)
    return (
        F.when(c.rlike(INT_TEXT), ~c.rlike(ZERO_TEXT))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
    )
