"""Feed-date parsing.

Feed dates look like ``Tue Feb 11 18:04:33 -0800 2020``: weekday, month,
day, time, UTC offset, year, separated by white space.  Only tokens 1
(month), 2 (day), 3 (time) and 5 (year) are read; the weekday, the offset
and anything after the year are ignored, so the wall-clock time is kept
unshifted.  The month is an English three-letter abbreviation in any case;
day, year and the three time fields are ASCII digits.  The result is a
``timestamp_ntz``; NULL, or text giving no valid calendar date and time
(February 30, hour 24, a missing field...), yields NULL.

Nearly all dates have each field at the same place and are read from there.
Only the others are split: :func:`parse_feed_dates` first projects their token
arrays, then builds the timestamps from them, so the white-space regular
expression runs once per such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import split_on_spaces

# English three-letter month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_DIGITS = r"^[0-9]{1,9}$"

_NAMES = [m.capitalize() for m in MONTHS]
# The form in which nearly all feed dates come: every field at a fixed place.
_USUAL = rf"^[A-Z][a-z][a-z] (?:{'|'.join(_NAMES)}) [0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-5][0-9] [+-][0-9]{{4}} [0-9]{{4}}$"


def _number(tok: Column) -> Column:
    return F.when(tok.rlike(_DIGITS), tok.cast("int"))


def feed_date_from_tokens(toks: Column) -> Column:
    """Timestamp from the white-space tokens of a feed date."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.get(toks, 1)))
    day = _number(F.get(toks, 2))
    year = _number(F.get(toks, 5))
    hms = F.split(F.get(toks, 3), ":", -1)
    fields = [_number(F.get(hms, i)) for i in range(3)]
    hour, minute, second = fields
    # try_make_timestamp_ntz rejects impossible days, hours above 23 and
    # minutes above 59 by returning NULL; it reads second 60 as the next
    # minute, so seconds are bounded here
    ok = (F.size(hms) == 3) & (month > 0) & year.between(1, 9999) & (second <= 59)
    made = F.try_make_timestamp_ntz(year, month.cast("int"), day, hour, minute, second.cast("decimal(16,6)"))
    return F.when(F.coalesce(ok, F.lit(False)), made)


def _usual(c: Column) -> Column:
    return F.coalesce(c.rlike(_USUAL), F.lit(False))


def _from_places(c: Column) -> Column:
    """Timestamp of a feed date in the usual form."""
    numbers = F.lit("".join(f"{i:02d}-" for i in range(1, 13)))  # as long as the names
    month = numbers.substr(F.instr(F.lit("".join(_NAMES)), F.substring(c, 5, 3)), F.lit(3))
    text = F.concat(F.substring(c, 27, 4), F.lit("-"), month, F.substring(c, 9, 2), F.lit(" "), F.substring(c, 12, 8))
    return F.when(~c.endswith(" 0000"), text.try_cast("timestamp_ntz"))


def _tokens(c: Column) -> Column:
    """Tokens of a feed date that isn't in the usual form."""
    return F.when(~_usual(c), split_on_spaces(c))


def _parsed(c: Column, tokens: Column) -> Column:
    # as a function of array elements, the long expression for other forms stays out of
    # the code generated for all rows, which the JVM only compiles up to a certain length
    others = F.get(F.transform(F.array(tokens), feed_date_from_tokens), 0)
    return F.when(tokens.isNull(), _from_places(c)).otherwise(others)


def parse_feed_date(c: Column | str) -> Column:
    """Parse one feed-date column into a ``timestamp_ntz`` (NULL when invalid)."""
    c = F.col(c) if isinstance(c, str) else c
    return _parsed(c, _tokens(c))


def parse_feed_dates(df: DataFrame, columns: list[str] | tuple[str, ...], suffix: str = "") -> DataFrame:
    """Parse feed-date text columns of ``df`` in two projections (tokens,
    then timestamps).  With an empty ``suffix`` the columns are replaced in
    place; otherwise the parsed values are added as ``<column><suffix>``."""
    if not columns:
        return df
    tok = {c: f"_tok_{c}" for c in columns}
    staged = df.select("*", *[_tokens(F.col(c)).alias(tok[c]) for c in columns])
    parsed = {c + suffix: _parsed(F.col(c), F.col(tok[c])) for c in columns}
    out = staged.withColumns(parsed)
    return out.drop(*tok.values())
