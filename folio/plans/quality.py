"""Quality gates and checks over the feeds, the warehouse and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import parse_feed_dates
from folio.operators.quality import column_profile, duplicate_keys, require, row_counts, union_all
from folio.plans import marts as _marts
from folio.plans import sqltext as _sql
from folio.plans.clean import latest_feed_rows
from folio.plans.warehouse import upserted, warehouse_state
from folio.schemas import ENTITIES, REVIEWS
from folio.sources.tables import read_feed, read_table


def quality_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report: every warehouse table (after this run's upserts) must
    hold a row, or the run stops."""
    return require(row_counts(warehouse_state(spark, tables_dir)), "quality_warehouse")


def quality_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report: each of the four leaderboards, default period, must hold a
    row, or the run stops."""
    r = upserted(spark, tables_dir, REVIEWS)
    a = upserted(spark, tables_dir, ENTITIES["authors"])
    b = upserted(spark, tables_dir, ENTITIES["books"])
    boards = _marts.build_marts(r, a, b)
    return require(row_counts({name: boards[name] for name in _marts.LEADERBOARDS}), "quality_marts")


def required_keys_report(feeds: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: NULL ids met in the allow-listed feed rows, NULL ids in the
    table to be written, and ``passed`` when the latter is 0."""
    parts = []
    for name, e in ENTITIES.items():
        # one pass over both inputs: tag each key by where it came from
        keys = feeds[name].select(F.lit(True).alias("_feed"), F.col(e.key).alias("_k")).unionByName(
            tables[name].select(F.lit(False).alias("_feed"), F.col(e.key).alias("_k"))
        )
        null_feed = F.count_if(F.col("_feed") & F.col("_k").isNull())
        null_table = F.count_if(~F.col("_feed") & F.col("_k").isNull())
        parts.append(
            keys.agg(null_feed.alias("feed_null_key_rows"), null_table.alias("null_key_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("feed_null_key_rows").cast("bigint"),
                F.col("null_key_rows").cast("bigint"),
                (F.col("null_key_rows") == 0).alias("passed"),
            )
        )
    return union_all(parts)


def quality_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL-key check of the four warehouse tables before they are written; a NULL
    key in one stops the run."""
    feeds = {name: read_feed(spark, tables_dir, e) for name, e in ENTITIES.items()}
    return require(required_keys_report(feeds, warehouse_state(spark, tables_dir)), "quality_required_keys")


def quality_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by more than one row of a warehouse table, and whether those rows are identical."""
    state = warehouse_state(spark, tables_dir)
    return union_all(
        [
            duplicate_keys(df, ENTITIES[name].key).select(F.lit(name).alias("table_name"), "*")
            for name, df in state.items()
        ]
    )


def quality_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, NaN and empty counts for every column of the four raw feeds (all files)."""
    return union_all(
        [column_profile(read_table(spark, tables_dir, e.feed_table), e.feed_table) for e in ENTITIES.values()]
    )


REVIEW_RULES = (
    "rating_null",
    "rating_out_of_range",
    "rating_fraction",
    "votes_negative",
    "added_after_updated",
    "added_date_unparsed",
    "updated_date_unparsed",
    "text_null",
)


def review_value_violations(kept_raw: DataFrame) -> DataFrame:
    """Count kept review rows breaking each value rule, in one pass over
    the raw kept rows (dates parsed inline)."""
    kept_raw = parse_feed_dates(kept_raw, REVIEWS.feed_dates, suffix="_parsed")
    rating = F.when(~F.isnan("review_rating"), F.col("review_rating"))
    added = F.col("review_added_date_parsed")
    updated = F.col("review_updated_date_parsed")
    rules = {
        "rating_null": rating.isNull(),
        "rating_out_of_range": rating.isNotNull() & ((rating < 0) | (rating > 5)),
        "rating_fraction": rating.isNotNull() & (rating != F.floor(rating)),
        "votes_negative": F.col("review_votes") < 0,
        "added_after_updated": added.isNotNull() & updated.isNotNull() & (added > updated),
        "added_date_unparsed": F.col("review_added_date").isNotNull() & added.isNull(),
        "updated_date_unparsed": F.col("review_updated_date").isNotNull() & updated.isNull(),
        "text_null": F.col("review_text").isNull(),
    }
    wide = kept_raw.agg(*[F.count_if(rules[r]).alias(r) for r in REVIEW_RULES])
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violating_rows")) for r in REVIEW_RULES]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.rule", "e.violating_rows")


def quality_review_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of cleaned reviews breaking simple value rules (every rule listed)."""
    return review_value_violations(latest_feed_rows(read_feed(spark, tables_dir, REVIEWS), REVIEWS))


# -- reference SQL (DuckDB) stating what each check returns --------------------

_TABLES = {name: _sql.upsert(e) for name, e in ENTITIES.items()}

QUALITY_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({sql}) t"
    for name, sql in _TABLES.items()
)


def _leaderboard_count_sql() -> str:
    from folio.plans import marts as m

    sqls = {
        "popular_authors_review_count": m.POPULAR_AUTHORS_REVIEW_COUNT_SQL,
        "popular_authors_average_rating": m.POPULAR_AUTHORS_AVERAGE_RATING_SQL,
        "popular_books_review_count": m.POPULAR_BOOKS_REVIEW_COUNT_SQL,
        "popular_books_average_rating": m.POPULAR_BOOKS_AVERAGE_RATING_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({sql}) t"
        for name, sql in sqls.items()
    )


QUALITY_MARTS_SQL = _leaderboard_count_sql()

QUALITY_REQUIRED_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
  (SELECT count(*) FROM {e.feed_table} WHERE suffix(landing_file, '/{e.file_name}') AND {e.key} IS NULL) AS feed_null_key_rows,
  (SELECT count(*) FROM ({_TABLES[name]}) t WHERE {e.key} IS NULL) AS null_key_rows,
  (SELECT count(*) FROM ({_TABLES[name]}) t WHERE {e.key} IS NULL) = 0 AS passed"""
    for name, e in ENTITIES.items()
)

QUALITY_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {e.key} AS id, count(*) AS row_count,
  count(DISTINCT ({", ".join(e.columns)})) = 1 AS identical
FROM ({_TABLES[name]}) t GROUP BY {e.key} HAVING count(*) > 1"""
    for name, e in ENTITIES.items()
)


def _profile_sql() -> str:
    parts = []
    for e in ENTITIES.values():
        for f in e.raw.fields:
            t = f.dataType.typeName()
            nan = f"count(*) FILTER (WHERE isnan({f.name}))" if t == "double" else "0"
            empty = f"count(*) FILTER (WHERE {f.name} = '')" if t == "string" else "0"
            parts.append(
                f"SELECT '{e.feed_table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {nan} AS nan_count, {empty} AS empty_count "
                f"FROM {e.feed_table}"
            )
    return " UNION ALL ".join(parts)


QUALITY_COLUMN_PROFILE_SQL = _profile_sql()

_R = "(CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END)"
_A = _sql.feed_date("review_added_date")
_U = _sql.feed_date("review_updated_date")
_RULES = {
    "rating_null": f"{_R} IS NULL",
    "rating_out_of_range": f"{_R} IS NOT NULL AND ({_R} < 0 OR {_R} > 5)",
    "rating_fraction": f"{_R} IS NOT NULL AND {_R} <> floor({_R})",
    "votes_negative": "review_votes < 0",
    "added_after_updated": f"{_A} IS NOT NULL AND {_U} IS NOT NULL AND {_A} > {_U}",
    "added_date_unparsed": f"review_added_date IS NOT NULL AND {_A} IS NULL",
    "updated_date_unparsed": f"review_updated_date IS NOT NULL AND {_U} IS NULL",
    "text_null": "review_text IS NULL",
}
QUALITY_REVIEW_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS violating_rows FROM ({_sql.latest(REVIEWS)}) k"
    for rule, cond in _RULES.items()
)
