"""Strict text-to-value grammars for the numeric and date fields of a loan line.

Spark's own casts accept more than a loan file may contain (``12d``, hex
floats, ``2024-1-5``), so each field is first matched against its grammar and
only then cast; anything else becomes NULL.  Surrounding white space,
including no-break and other Unicode spaces, is ignored for numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may pad a number: ASCII and Unicode spaces.
WHITE_SPACE = (
    "[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Signed decimal with optional exponent, or nan / inf / infinity in any case.
DECIMAL_NUMBER = (
    "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    "|[+-]?(?:[nN][aA][nN]|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?)"
)

# Optional sign and decimal digits.
INTEGER_NUMBER = "[+-]?[0-9]+"

ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _padded(core: str) -> str:
    return f"^{WHITE_SPACE}*({core}){WHITE_SPACE}*$"


DOUBLE_TEXT = _padded(DECIMAL_NUMBER)
INTEGER_TEXT = _padded(INTEGER_NUMBER)


_DIGITS = "0123456789"


def _plain_number(text: Column, allowed_rest: tuple[str, ...]) -> Column:
    """True when ``text`` is an optional sign, digits and the allowed point, checked without a regex.

    ``allowed_rest`` lists what may remain once the digits are removed; a
    sign must come first and at least one digit must be present.
    """
    rest = F.translate(text, _DIGITS, "")
    signed = text.startswith("-") | text.startswith("+")
    unsigned_ok = rest.isin(*[r for r in allowed_rest if not r.startswith(("-", "+"))])
    signed_ok = signed & rest.isin(*[r for r in allowed_rest if r.startswith(("-", "+"))])
    return (unsigned_ok | signed_ok) & (F.length(text) > F.length(rest))


def double_core(text: Column) -> Column:
    """The number inside ``text`` without padding, or '' when it is not a decimal or nan/inf.

    The common shape (sign, digits, one point) is recognised with cheap
    string functions; only other texts are matched against the full grammar.
    """
    plain = _plain_number(text, ("", ".", "-", "-.", "+", "+."))
    return F.when(plain, text).otherwise(F.regexp_extract(text, DOUBLE_TEXT, 1))


def double_from_core(core: Column) -> Column:
    """DOUBLE from the output of :func:`double_core`; NULL for '' or NULL."""
    return (
        F.when(core.isNull() | (core == ""), F.lit(None).cast("double"))
        .when(F.lower(core).endswith("nan"), F.lit(float("nan")))
        .otherwise(core.try_cast("double"))
    )


def parse_double(text: Column) -> Column:
    """A decimal or nan/inf text as DOUBLE; NULL for anything else."""
    return double_from_core(double_core(text))


def integer_core(text: Column) -> Column:
    """Sign and digits inside ``text`` without padding, or ''."""
    plain = _plain_number(text, ("", "-", "+"))
    return F.when(plain, text).otherwise(F.regexp_extract(text, INTEGER_TEXT, 1))


def bigint_from_core(core: Column) -> Column:
    return core.try_cast("bigint")


def parse_bigint(text: Column) -> Column:
    """Optional sign and digits fitting 64 bits as BIGINT; NULL otherwise (``12.0`` too)."""
    return bigint_from_core(integer_core(text))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD`` as DATE; NULL otherwise.

    The shape test is :data:`ISO_DATE` written with plain string functions:
    ten characters, eight ASCII digits and dashes at positions 5 and 8.
    """
    shaped = (
        (F.length(text) == 10)
        & (F.translate(text, _DIGITS, "") == "--")
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
    )
    return F.when(shaped, text.try_cast("date"))


def is_finite(x: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
