"""Lenient parsing of exported text into typed values.

Exports carry dates and some numbers as free text. A value that does not have
the expected shape becomes NULL instead of failing the job, and the shape is
checked before any cast, so ANSI mode never raises and partial text such as
``12d`` is never read as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date, optionally followed by 'T' and a time of day with an optional zone.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"

# Optional sign, digits, optional point followed by digits.
PLAIN_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?\z"

# Optional sign and digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+\z"


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c.cast("string"))


def parse_date_text(col: Column | str) -> Column:
    """Date of an ISO ``yyyy-MM-dd`` text, with any time of day dropped.

    Spaces around the text are ignored. Anything else, including a day that
    does not exist on the calendar, gives NULL.
    """
    t = _text(col)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_plain_number(col: Column | str) -> Column:
    """Double of a plain decimal text; NULL for blanks, tokens such as N/A or NaN, and partial numbers."""
    t = _text(col)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_number(col: Column | str) -> Column:
    """Long of a whole-number text; NULL for anything else, including fractions and overflow."""
    t = _text(col)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("long"))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_pattern(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_text_sql(name: str) -> str:
    """SQL text of ``parse_date_text`` over column ``name``, for wide projections."""
    t = f"trim(CAST({_quote(name)} AS STRING))"
    return (f"CASE WHEN {t} RLIKE {_sql_pattern(DATE_TEXT_PATTERN)} "
            f"THEN try_to_date(substring({t}, 1, 10), 'yyyy-MM-dd') END")


def plain_number_sql(name: str) -> str:
    """SQL text of ``parse_plain_number`` over column ``name``."""
    t = f"trim(CAST({_quote(name)} AS STRING))"
    return f"CASE WHEN {t} RLIKE {_sql_pattern(PLAIN_NUMBER_PATTERN)} THEN try_cast({t} AS DOUBLE) END"


def whole_number_sql(name: str) -> str:
    """SQL text of ``parse_whole_number`` over column ``name``."""
    t = f"trim(CAST({_quote(name)} AS STRING))"
    return f"CASE WHEN {t} RLIKE {_sql_pattern(WHOLE_NUMBER_PATTERN)} THEN try_cast({t} AS BIGINT) END"
