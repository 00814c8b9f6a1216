"""Text cleaning.

White space is the Unicode White_Space set plus the four information
separators U+001C..U+001F (the characters Python's ``str.split`` treats
as blanks).  Spark's ``\\s`` only matches six ASCII characters, so the class
is spelled out: tab to carriage return, the separators, NEL, and the
Unicode separator categories Zs, Zl and Zp.  U+200B (zero-width space) is a
format character, not white space, and is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of white space, as a Java regular expression.
WHITE_SPACE_RUN = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(c: Column | str) -> Column:
    """Trim white space at both ends and turn each inner run into one space.
    NULL stays NULL; everything else is unchanged.

    One regular-expression pass turns every run (edges included) into a
    single ASCII space; ``trim`` then drops the edge spaces."""
    return F.trim(F.regexp_replace(_col(c), WHITE_SPACE_RUN, " "))


def name_key(c: Column | str) -> Column:
    """A matching key that ignores case and spacing: squeezed, then
    lower-cased by Unicode rules.  Accents are kept."""
    return F.lower(squeeze_spaces(c))


def split_on_spaces(c: Column | str) -> Column:
    """Tokens of a text split on white-space runs, ignoring leading and
    trailing blanks (an all-blank text gives an empty array)."""
    squeezed = squeeze_spaces(c)
    return F.when(squeezed == "", F.array().cast("array<string>")).otherwise(F.split(squeezed, " "))


# A word: a maximal run of Unicode letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


def words(c: Column | str) -> Column:
    """Array of lower-cased words of a text (NULL for a NULL text)."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD), 0), lambda w: F.lower(w))
