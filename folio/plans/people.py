"""Readers as they were, and authors who may be one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import name_key
from folio.operators.as_of import join_as_of
from folio.operators.similar import similar_sets
from folio.plans import sqltext as _sql
from folio.plans.analytics import USER_PROFILE_HISTORY_SQL, user_profile_history
from folio.plans.warehouse import upserted
from folio.schemas import AUTHORS, REVIEWS, VERSION_COL
from folio.sources.workdir import run_dir, stored


def reviews_with_reader_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its reader's location and display name as they stood
    when it was recorded, not as they are today."""
    reviews = upserted(spark, tables_dir, REVIEWS).select("review_id", "user_id", VERSION_COL)
    profiles = user_profile_history(spark, tables_dir).withColumnRenamed("valid_from", "profile_since")
    return join_as_of(reviews, profiles, "user_id", VERSION_COL, "profile_since", ["location", "user_display_name"])


def similar_names(authors: DataFrame, work: str, least: float = 0.5) -> DataFrame:
    """Pairs of author ids whose names share at least the part ``least`` of their
    runs of three characters, the ends of a name counting as spaces.  Case and
    spacing don't matter; of several names of an id the most similar counts."""
    names = authors.where("author_id IS NOT NULL").select("author_id", name_key("name").alias("name")).where("name != ''").distinct()
    names = stored(names, f"{work}/names")
    triples = F.expr("transform(sequence(1, length(name)), i -> substring(' ' || name || ' ', i, 3))")
    pairs = similar_sets(names.select("name").distinct().withColumn("triples", triples), "name", "triples", least, f"{work}/pairs")
    same = names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity")).distinct()
    a, b = (names.select(F.col("name").alias(n), F.col("author_id").alias(f"id_{n}")) for n in "ab")
    found = pairs.union(same).join(a, "a").join(b, "b").where("id_a != id_b")
    ids = F.least("id_a", "id_b").alias("author_id_1"), F.greatest("id_a", "id_b").alias("author_id_2")
    return found.groupBy(*ids).agg(F.max("similarity").alias("similarity"))


def similar_author_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different author ids whose names nearly match, as candidates for merging."""
    return similar_names(upserted(spark, tables_dir, AUTHORS), run_dir(spark, "similar_author_names"))


REVIEWS_WITH_READER_THEN_SQL = f"""
WITH r AS (SELECT review_id, user_id, record_create_timestamp, row_number() OVER () AS _n FROM ({_sql.upsert(REVIEWS)}) u)
SELECT r.review_id, r.user_id, r.record_create_timestamp, location, user_display_name, valid_from AS profile_since
FROM r LEFT JOIN ({USER_PROFILE_HISTORY_SQL}) p ON p.user_id = r.user_id AND valid_from <= r.record_create_timestamp
QUALIFY row_number() OVER (PARTITION BY _n ORDER BY valid_from DESC NULLS LAST, location NULLS LAST, user_display_name NULLS LAST) = 1
"""

SIMILAR_AUTHOR_NAMES_SQL = f"""
WITH n AS (SELECT DISTINCT author_id, lower({_sql.squeeze("name")}) AS k FROM ({_sql.upsert(AUTHORS)}) u WHERE author_id IS NOT NULL AND name IS NOT NULL),
t AS (SELECT author_id, k, list_distinct([substring(' ' || k || ' ', i, 3) FOR i IN range(1, length(k) + 1)]) AS s FROM n WHERE k != ''),
p AS (SELECT a.author_id AS author_id_1, b.author_id AS author_id_2, len(list_intersect(a.s, b.s)) AS c, len(a.s) + len(b.s) AS n
      FROM t a JOIN t b ON a.author_id < b.author_id)
SELECT author_id_1, author_id_2, max(c / (n - c)) AS similarity FROM p WHERE c / (n - c) >= 0.5 GROUP BY ALL
"""
