"""Entity declarations.

The four entities share one cleaning and upsert code path; what differs
between them (key, landing file name, CSV dialect, column cleaners,
warehouse schema) is declared here once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


AUTHORS_SCHEMA = _struct(
    ("author_id", LONG),
    ("name", STRING),
    ("role", STRING),
    ("profile_url", STRING),
    ("average_rating", DOUBLE),
    ("rating_count", LONG),
    ("text_review_count", LONG),
    ("record_create_timestamp", TS),
)

REVIEWS_SCHEMA = _struct(
    ("review_id", LONG),
    ("user_id", LONG),
    ("book_id", LONG),
    ("author_id", LONG),
    ("review_text", STRING),
    ("review_rating", DOUBLE),
    ("review_votes", LONG),
    ("spoiler_flag", BOOL),
    ("spoiler_state", STRING),
    ("review_added_date", TS),
    ("review_updated_date", TS),
    ("review_read_count", LONG),
    ("comments_count", LONG),
    ("review_url", STRING),
    ("record_create_timestamp", TS),
)

BOOKS_SCHEMA = _struct(
    ("book_id", LONG),
    ("title", STRING),
    ("title_without_series", STRING),
    ("image_url", STRING),
    ("book_url", STRING),
    ("num_pages", LONG),
    ("format", STRING),
    ("edition_information", STRING),
    ("publisher", STRING),
    ("publication_day", LONG),
    ("publication_year", LONG),
    ("publication_month", LONG),
    ("average_rating", DOUBLE),
    ("ratings_count", LONG),
    ("description", STRING),
    ("authors", LONG),
    ("published", LONG),
    ("record_create_timestamp", TS),
)

USERS_SCHEMA = _struct(
    ("user_id", LONG),
    ("user_name", STRING),
    ("user_display_name", STRING),
    ("location", STRING),
    ("profile_link", STRING),
    ("uri", STRING),
    ("user_image_url", STRING),
    ("small_image_url", STRING),
    ("has_image", BOOL),
    ("record_create_timestamp", TS),
)

VERSION_COL = "record_create_timestamp"
LANDING_COL = "landing_file"


def raw_schema(warehouse: T.StructType, text_columns: tuple[str, ...] = ()) -> T.StructType:
    """The landing-feed schema: warehouse columns (text columns kept as
    strings until parsed) plus the landing file path."""
    fields = [
        T.StructField(f.name, STRING if f.name in text_columns else f.dataType, True)
        for f in warehouse.fields
    ]
    return T.StructType(fields + [T.StructField(LANDING_COL, STRING, True)])


@dataclass(frozen=True)
class Entity:
    """One warehouse entity and how its landing feed is read and cleaned.

    ``escape`` is the CSV escape character of the feed's dialect: the
    author feed escapes quotes with a backslash, the other feeds double
    them.  ``multiline`` lets quoted fields span lines (names, locations
    and long texts may hold line breaks).  ``squeeze`` lists text columns whose white space is normalised,
    ``feed_dates`` the columns parsed from feed-date text, ``nan_to_null``
    the double columns whose NaN values become NULL.
    """

    name: str
    key: str
    file_name: str
    feed_table: str
    store_table: str
    schema: T.StructType
    escape: str = '"'
    multiline: bool = False
    squeeze: tuple[str, ...] = ()
    feed_dates: tuple[str, ...] = ()
    nan_to_null: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def raw(self) -> T.StructType:
        return raw_schema(self.schema, self.feed_dates)


AUTHORS = Entity(
    name="authors",
    key="author_id",
    file_name="author.csv",
    feed_table="author_feed",
    store_table="author_store",
    schema=AUTHORS_SCHEMA,
    escape="\\",
    multiline=True,
    squeeze=("name",),
)

REVIEWS = Entity(
    name="reviews",
    key="review_id",
    file_name="reviews.csv",
    feed_table="review_feed",
    store_table="review_store",
    schema=REVIEWS_SCHEMA,
    multiline=True,
    feed_dates=("review_added_date", "review_updated_date"),
    nan_to_null=("review_rating",),
)

BOOKS = Entity(
    name="books",
    key="book_id",
    file_name="book.csv",
    feed_table="book_feed",
    store_table="book_store",
    schema=BOOKS_SCHEMA,
    multiline=True,
)

USERS = Entity(
    name="users",
    key="user_id",
    file_name="user.csv",
    feed_table="user_feed",
    store_table="user_store",
    schema=USERS_SCHEMA,
    multiline=True,
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (AUTHORS, BOOKS, REVIEWS, USERS)}
