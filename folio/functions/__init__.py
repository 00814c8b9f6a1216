"""Column expressions built only from Spark's native functions, so they stay
inside whole-stage code generation."""

from folio.functions.dates import parse_feed_date
from folio.functions.text import name_key, squeeze_spaces, WHITE_SPACE_RUN
from folio.functions.time import truncate_to_millis

__all__ = ["parse_feed_date", "name_key", "squeeze_spaces", "truncate_to_millis", "WHITE_SPACE_RUN"]
