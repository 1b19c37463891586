"""Column expressions for text cleaning and number/date reading.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Java's ``\\s`` does not match a no-break space, hence the
``(?U)`` flag where all Unicode white space is meant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations accepted in day-month-year dates, Spanish and English,
# lower case, with their month numbers.
MONTHS = {
    "ene": 1, "jan": 1,
    "feb": 2,
    "mar": 3,
    "abr": 4, "apr": 4,
    "may": 5,
    "jun": 6,
    "jul": 7,
    "ago": 8, "aug": 8,
    "sep": 9, "sept": 9,
    "oct": 10,
    "nov": 11,
    "dic": 12, "dec": 12,
}
MONTH_ALTERNATION = "|".join(sorted(MONTHS, key=lambda m: (-len(m), m)))
HTML_SPACE_CLASS = "[ \\t\\n\\f\\r]"
PLAIN_DECIMAL = "^[0-9]+(\\.[0-9]+)?\\z"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(c, "^(?U)\\s+|(?U)\\s+$", "")


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(c)


def remove_unicode_space(c: Column) -> Column:
    return F.regexp_replace(c, "(?U)\\s+", "")


def has_class_token(class_attr: Column, token: Column | str) -> Column:
    """True when ``token`` is one of the white-space separated class tokens."""
    token = F.lit(token) if isinstance(token, str) else token
    tokens = F.split(F.coalesce(class_attr, F.lit("")), HTML_SPACE_CLASS + "+")
    return F.coalesce(F.array_contains(tokens, token), F.lit(False))


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def plain_decimal(text: Column) -> Column:
    """Digits with an optional '.' fraction, as a finite double; otherwise NULL."""
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL) & finite(number), number)


def grouped_decimal(text: Column, decimal_sep: Column, group_sep: Column) -> Column:
    """Read a number printed with the given separators; NULL when it does not fit.

    Digits, ``group_sep`` only between groups of three, at most one
    ``decimal_sep`` followed by digits.  The number is read as written, never
    inverted: with a decimal comma, ``3,75`` is 3.75 and ``3.75`` is rejected.
    """
    no_groups = group_sep.isNull() | (group_sep == "")
    q_dec = F.concat(F.lit("\\Q"), decimal_sep, F.lit("\\E"))
    q_grp = F.concat(F.lit("\\Q"), group_sep, F.lit("\\E"))
    integer = F.when(no_groups, F.lit("[0-9]+")).otherwise(
        F.concat(F.lit("([0-9]+|[0-9]{1,3}("), q_grp, F.lit("[0-9]{3})+)"))
    )
    pattern = F.concat(F.lit("^"), integer, F.lit("("), q_dec, F.lit("[0-9]+)?\\z"))
    ungrouped = F.when(no_groups, text).otherwise(F.replace(text, group_sep, F.lit("")))
    plain = F.replace(ungrouped, decimal_sep, F.lit("."))
    number = plain.try_cast("double")
    return F.when(F.regexp_like(text, pattern) & finite(number), number)


def ymd_prefix_date(text: Column) -> Column:
    """The date printed in the first ten characters as YYYY-MM-DD, else NULL."""
    head = F.substring(text, 1, 10)
    return F.when(
        head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd")
    )


def dmy_date(text: Column) -> Column:
    """``D/M/YYYY`` with one or two digit day and month; impossible dates give NULL."""
    return F.when(
        text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy")
    )


def month_number(abbrev: Column) -> Column:
    mapping = F.create_map(*[x for m, n in MONTHS.items() for x in (F.lit(m), F.lit(n))])
    return F.element_at(mapping, F.lower(abbrev))


def day_month_name_year(text: Column) -> Column:
    """The first ``D MON YYYY`` in ``text``, MON a Spanish or English abbreviation."""
    pattern = f"(?i)(?<![0-9])([0-9]{{1,2}})[ ]+({MONTH_ALTERNATION})\\.?[ ]+([0-9]{{4}})(?![0-9])"
    day = F.regexp_extract(text, pattern, 1)
    mon = month_number(F.regexp_extract(text, pattern, 2))
    year = F.regexp_extract(text, pattern, 3)
    printed = F.concat_ws("-", year, mon.cast("string"), day)
    return F.when(mon.isNotNull(), F.try_to_date(printed, "yyyy-M-d"))
