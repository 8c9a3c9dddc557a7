"""Column expressions for names, keys, tokens and numbers.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end. ``trim`` removes spaces only,
# leaving tabs and newlines in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (tabs and newlines included) at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def capitalize(c: Column | str) -> Column:
    """First character upper-cased, every other character lower-cased.

    Unlike ``initcap`` this does not capitalise later words:
    ``DE LA CRUZ`` becomes ``De la cruz``.
    """
    c = col_of(c)
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def campus_key(c: Column | str) -> Column:
    """Lower-case a campus and turn each space into an underscore."""
    return F.replace(F.lower(col_of(c)), F.lit(" "), F.lit("_"))


def tokens(c: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits; [] for NULL."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col_of(c)), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def padded_token_text(c: Column | str) -> Column:
    """Tokens joined by single spaces with a space at each end.

    A phrase whose tokens occur consecutively in the field is then a plain
    substring: `` <t1> <t2> ``.
    """
    return F.concat(F.lit(" "), F.array_join(tokens(c), " "), F.lit(" "))


def try_long(c: Column | str) -> Column:
    return col_of(c).try_cast("bigint")


def try_int(c: Column | str) -> Column:
    return col_of(c).try_cast("int")


def try_double(c: Column | str) -> Column:
    """A plain decimal number, or NULL; the cast alone also takes ``NaN`` and ``5d``."""
    c = col_of(c).cast("string")
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def year_of_date_text(c: Column | str) -> Column:
    """Year from a date text: its last four characters, NULL if not a number."""
    return try_int(F.right(strip_ws(c), F.lit(4)))
