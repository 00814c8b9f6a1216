"""Held-out quality of the text models and sanity laws of the recommender,
on the sf0.01 tables."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from folio.plans import learn, warehouse
from folio.schemas import REVIEWS


def test_spoiler_classifier_auc(spark, sf001):
    scores = learn.spoiler_classifier(spark, sf001)
    assert scores.columns == ["review_id", "spoiler_score"]
    labels = warehouse.cleaned(spark, sf001, REVIEWS).select("review_id", F.col("spoiler_flag").cast("double").alias("y"))
    joined = scores.join(labels.distinct(), "review_id").where("y IS NOT NULL")
    assert joined.where("spoiler_score < 0 OR spoiler_score > 1").count() == 0
    assert scores.where(F.pmod("review_id", F.lit(5)) != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="spoiler_score", labelCol="y").evaluate(joined)
    assert auc >= 0.85


def test_rating_from_text_beats_mean(spark, sf001):
    pred = learn.rating_from_text(spark, sf001)
    rows = warehouse.cleaned(spark, sf001, REVIEWS).where("review_text IS NOT NULL AND review_rating IS NOT NULL")
    train_mean = rows.where(F.pmod("review_id", F.lit(5)) != 0).agg(F.avg("review_rating")).first()[0]
    test = rows.where(F.pmod("review_id", F.lit(5)) == 0).select("review_id", "review_rating")
    assert pred.count() == test.count()
    j = pred.join(test.dropDuplicates(["review_id"]), "review_id")
    err = j.select(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("review_rating")) ** 2)),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("review_rating")) ** 2)),
    ).first()
    assert err[0] <= 0.75 * err[1]


def test_recommendations_are_unread_and_ranked(spark, sf001):
    recs = learn.book_recommendations(spark, sf001).cache()
    read = (
        warehouse.upserted(spark, sf001, REVIEWS)
        .where("user_id IS NOT NULL AND book_id IS NOT NULL")
        .select("user_id", "book_id")
        .distinct()
    )
    assert recs.join(read, ["user_id", "book_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("book_id").alias("d"), F.min("position").alias("lo"), F.max("position").alias("hi")
    )
    assert per_user.where("n > 10 OR d <> n OR lo <> 1 OR hi <> n").count() == 0
    books = read.select("book_id").distinct().count()
    heavy = read.groupBy("user_id").count().where(f"count <= {books - 10}")
    assert heavy.join(per_user.where("n = 10"), "user_id", "left_anti").count() == 0


def test_recommendations_follow_shared_taste(spark, tmp_path):
    # readers 0-19 choose from books 0-49, readers 20-39 from books 100-149; all ids are beyond an int
    big, draw = 1 << 40, random.Random(5)
    rows = [(big + u, big + 100 * (u // 20) + b, 4.0) for u in range(40) for b in range(50) if draw.random() < 0.6]
    history = spark.createDataFrame(rows, "user_id bigint, book_id bigint, preference double")
    got = learn.recommend_unread(history, str(tmp_path / "a"), rank=2, tastes=2).collect()
    assert len(got) == 40 * 10
    assert not {(r.user_id, r.book_id) for r in got} & {(u, b) for u, b, _ in rows}
    alike = sum((r.user_id - big) // 20 == (r.book_id - big) // 100 for r in got)
    assert alike >= 0.95 * len(got)


def test_recommendations_are_the_best_of_all_books(spark, tmp_path):
    draw = random.Random(7)
    rows = [(u, b, float(draw.randint(1, 6))) for u in range(150) for b in draw.sample(range(600), draw.choice([2, 3, 20]))]
    history = spark.createDataFrame(rows, "user_id bigint, book_id bigint, preference double")
    got = defaultdict(list)
    for r in learn.recommend_unread(history, str(tmp_path / "a"), tastes=4).orderBy("user_id", "position").collect():
        got[r.user_id].append(r.score)

    def table(name):
        return spark.read.parquet(str(tmp_path / "a" / name)).collect()

    users, read = {r.u: r.user_id for r in table("users")}, {(r.u, r.b) for r in table("read")}
    items = table("items")
    for r in table("readers"):
        scores = [sum(x * y for x, y in zip(r.likes, i.factors)) for i in items if (r.u, i.b) not in read]
        assert got[users[r.u]] == pytest.approx(sorted(scores, reverse=True)[:10], abs=1e-9)


def test_readers_are_matched_in_bulk_with_their_best_books():
    draw = np.random.default_rng(3)
    likes, factors = (draw.normal(size=(n, 4)).astype(np.float32) for n in (1500, 3000))
    likes[:3], factors[:700] = 0, 0  # made up: some without any factors
    factors[700:1400] = factors[1400]  # and many alike
    depth = draw.integers(1, 40, len(likes))
    floor = np.where(draw.random(len(likes)) < 0.5, -np.inf, 0.0)
    seekers = pa.table({"u": np.arange(len(likes), dtype=np.int32), "likes": list(likes), "floor": floor, "depth": depth})
    books = pa.table({"b": np.arange(len(factors), dtype=np.int32)[::-1], "factors": list(factors[::-1])})
    got = defaultdict(list)
    for r in learn._best_matches(seekers, books).to_pylist():
        got[r["u"]].append((-r["score"], r["b"]))
    for u in range(0, len(likes), 7):
        scores = sum(likes[u, n].astype(float) * factors[:, n] for n in range(4))
        best = np.lexsort((np.arange(len(factors)), -scores))[: depth[u]]
        assert sorted(got[u]) == [(-scores[b], b) for b in best if scores[b] >= floor[u]]


def test_no_history_gives_no_recommendations(spark, tmp_path):
    none = spark.createDataFrame([], "user_id bigint, book_id bigint, preference double")
    assert learn.recommend_unread(none, str(tmp_path / "a")).collect() == []
