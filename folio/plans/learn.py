"""Models learned from the reviews: spoiler flags and star ratings from the
review text, and book recommendations from the review history.

All three are Spark ML pipelines, trained and scored on the cluster.  The
text models turn each text into word-presence features and fit a linear
model; the recommender factorises the user-book matrix with alternating
least squares.  Each job saves its fitted model and a one-row metrics table
under a fresh folder of the shared directory.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import top_k_per_group
from folio.operators.numbering import hash_bucket, numbered
from folio.plans.warehouse import cleaned, upserted
from folio.schemas import REVIEWS
from folio.sources.workdir import run_dir, stored


def held_out():
    """Held-out rows: review ids divisible by five."""
    return F.pmod(F.col("review_id"), F.lit(5)) == 0


def text_features(size: int = 1 << 17) -> list:
    """Stages turning ``review_text`` into ``features``: lower-cased word
    tokens (runs of letters and marks), then word presence (0/1), each word at
    a hashed place among ``size``, so that no word is left out and no
    vocabulary is kept.  Presence rather than counts keeps a few telling words
    from being drowned by long texts."""
    return [
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{M}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="features", binary=True, numFeatures=size),
    ]


def _save_metrics(spark: SparkSession, path: str, metrics: dict[str, float]) -> None:
    spark.createDataFrame([metrics]).coalesce(1).write.mode("overwrite").json(path)


def train_spoiler_model(train: DataFrame) -> PipelineModel:
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.02)
    return Pipeline(stages=[*text_features(), lr]).fit(train)


def spoiler_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("review_id", vector_to_array("probability")[1].alias("spoiler_score"), "label")


def spoiler_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score held-out reviews (review id divisible by five) for spoilers
    from their text; ``spoiler_state`` is not used, as it restates the
    label.  Saves the model and the held-out area under the ROC curve."""
    out = run_dir(spark, "spoiler_classifier")
    rows = (
        cleaned(spark, tables_dir, REVIEWS)
        .where(F.col("review_text").isNotNull() & F.col("spoiler_flag").isNotNull())
        .select("review_id", "review_text", F.col("spoiler_flag").cast("double").alias("label"))
    )
    rows = stored(rows, out + "/rows")
    model = train_spoiler_model(rows.where(~held_out()))
    scored = spoiler_scores(model, rows.where(held_out())).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="spoiler_score", labelCol="label").evaluate(scored)
    model.write().overwrite().save(out + "/model")
    _save_metrics(spark, out + "/metrics", {"area_under_roc": float(auc)})
    return scored.select("review_id", "spoiler_score")


def rating_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict held-out reviews' star ratings from their text alone.
    Saves the model with the held-out root mean squared error and that of
    always predicting the mean training rating."""
    out = run_dir(spark, "rating_from_text")
    rows = (
        cleaned(spark, tables_dir, REVIEWS)
        .where(F.col("review_text").isNotNull() & F.col("review_rating").isNotNull())
        .select("review_id", "review_text", F.col("review_rating").alias("label"))
    )
    rows = stored(rows, out + "/rows")
    train, test = rows.where(~held_out()), rows.where(held_out())
    # the lasso penalty keeps the few words that carry the rating
    lr = LinearRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.03, elasticNetParam=1.0)
    model = Pipeline(stages=[*text_features(), lr]).fit(train)
    clamp = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(5.0))
    scored = model.transform(test).select("review_id", clamp.alias("predicted_rating"), "label").cache()
    rmse = RegressionEvaluator(predictionCol="predicted_rating", labelCol="label", metricName="rmse").evaluate(scored)
    mean = train.agg(F.avg("label")).first()[0]
    base = scored.select(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    model.write().overwrite().save(out + "/model")
    _save_metrics(spark, out + "/metrics", {"rmse": float(rmse), "baseline_rmse": float(base)})
    return scored.select("review_id", "predicted_rating")


# -- recommendations ---------------------------------------------------------------


def reading_history(reviews: DataFrame) -> DataFrame:
    """One row per (user, book) read, with an implicit preference: the
    number of reviews plus the mean star rating given (0 when unrated)."""
    return (
        reviews.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .groupBy("user_id", "book_id")
        .agg((F.count(F.lit(1)) + F.coalesce(F.avg("review_rating"), F.lit(0.0))).alias("preference"))
    )


def _short_ids(history: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 1 as the int ``name``
    that the factoriser needs; more than an int can count fail the job."""
    ids = history.select(column).distinct().withColumn("_hash", F.xxhash64(column))
    rows = numbered(ids, [], ["_hash", column], hash_bucket("_hash"), name)
    return rows.select(column, F.col(name).cast("int"))


def _unrolled(a: str, b: str, rank: int):
    """The product of two arrays of ``rank`` numbers, compiled for use on many pairs."""
    return reduce(add, [F.col(a)[i].cast("double") * F.col(b)[i] for i in range(rank)])


def _part(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(float)


def _best_matches(seekers: pa.Table, books: pa.Table) -> pa.Table:
    """For each of the ``seekers`` (u, likes, floor, depth) the ``depth`` best of
    the ``books`` (b, factors), without those that score less than ``floor``.

    Books come in order of their factors' length, which bounds their scores, so the
    score to beat rises early.  Products are taken in single precision; what comes
    near the score to beat is scored again in double precision.
    """
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
    if len(seekers) and len(books):
        factors, b = _matrix(books, "factors"), books["b"].to_numpy()
        size = np.linalg.norm(factors, axis=1)
        order = np.lexsort((b, -size))
        factors, b, size = factors[order], b[order], size[order]
        short, some_size = factors.astype(np.float32), np.count_nonzero(size)
        seekers = seekers.sort_by("depth")
        for at in range(0, len(seekers), 1024):
            some = seekers.slice(at, 1024)
            u, least, depth, likes = some["u"].to_numpy(), some["floor"].to_numpy().copy(), some["depth"].to_numpy(), _matrix(some, "likes")
            length = np.linalg.norm(likes, axis=1)
            unit = (likes / np.where(length > 0, length, 1)[:, None]).astype(np.float32)
            i, j, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
            # books without factors all score 0, so the first few by number are enough
            start, end = 0, min(len(b), some_size + depth[-1])
            while start < end:
                stop = min(end, start + min(max(start, 512), 4096))
                # relative to the length of a seeker's factors; all books score 0 for a seeker without any
                beat = np.divide(least, length, out=np.full(len(u), -np.inf), where=length > 0) - 1e-5 * size[start]
                open_ = np.flatnonzero(np.where(length > 0, size[start] >= beat, False))
                if not len(open_):
                    break
                x, y = np.nonzero(unit[open_] @ short[start:stop].T >= beat[open_, None].astype(np.float32))
                x, y = open_[x], y + start
                new = sum(likes[x, n] * factors[y, n] for n in range(likes.shape[1]))
                good = new >= least[x]
                i, j, score = (np.concatenate(p) for p in ((i, x[good]), (j, y[good]), (score, new[good])))
                sort = np.lexsort((b[j], -score, i))
                i, j, score = i[sort], j[sort], score[sort]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                last = place == depth[i] - 1
                least[i[last]] = score[last]
                keep = place < depth[i]
                i, j, score, start = i[keep], j[keep], score[keep], stop
            found.append((u[i], b[j], score))
            for none in np.flatnonzero((length == 0) & (least <= 0)):
                first = np.sort(b)[: depth[none]]
                found.append((np.full(len(first), u[none]), first, np.zeros(len(first))))
    return pa.table(dict(zip(("u", "b", "score"), map(np.concatenate, zip(*found)))))


def _block(position):
    """Blocks of positions: 1, 2-3, 4-7, 8-15 and so on."""
    return F.floor(F.log2(position)).cast("int")


def _ranked_books(books: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Every book's position in the list of each taste, best match first."""
    tastes = F.posexplode(F.array(*[F.lit(c) for c in centres])).alias("taste", "centre")
    scored = books.select("b", "factors", tastes).select("taste", "b", _unrolled("factors", "centre", len(centres[0])).alias("match"))
    steps = [i / 64 for i in range(1, 64)]
    cuts = scored.groupBy("taste").agg(F.percentile_approx("match", steps).alias("cuts"))
    # one short row per taste
    cut = scored.join(F.broadcast(cuts), "taste")
    better = F.size(F.filter("cuts", lambda c: c > F.col("match")))
    return numbered(cut.withColumn("better", better), ["taste"], [F.desc("match"), "b"], F.col("better"), "position").select(
        "taste", "b", _block(F.col("position")).alias("block")
    )


def recommend_unread(
    history: DataFrame, work: str, k: int = 10, rank: int = 16, tastes: int = 32, seed: int = 13
) -> DataFrame:
    """Top-k unread books per user from implicit-feedback ALS.

    These are the books that the user's own factors rank highest among all.
    Users are clustered by their factors into ``tastes``, and all books are
    ranked once for each.  A user who has read n books first takes the first
    n + k books of their taste's list or somewhat more; the k-th best unread one
    of these is the score to beat.  All books that may beat it are then scored, as
    products of matrices for many readers at once; of these, the best n + k hold
    the best k unread ones.  Steps are written under the new folder ``work``.  An
    empty history gives no rows.
    """
    users = stored(_short_ids(history, "user_id", "u"), work + "/users")
    books = stored(_short_ids(history, "book_id", "b"), work + "/books")
    read = stored(history.join(users, "user_id").join(books, "book_id").select("u", "b", "preference"), work + "/read")
    if read.isEmpty():
        return history.sparkSession.createDataFrame([], RECOMMENDED)
    als = ALS(
        userCol="u", itemCol="b", ratingCol="preference", implicitPrefs=True, rank=rank, maxIter=10,
        regParam=0.05, alpha=4.0, seed=seed,
    )
    model = als.fit(read)
    readers = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("likes"))
    readers = stored(readers.withColumn("point", array_to_vector("likes")), work + "/readers")
    items = stored(model.itemFactors.select(F.col("id").alias("b"), F.col("features").alias("factors")), work + "/items")

    clusters = KMeans(k=tastes, featuresCol="point", predictionCol="taste", maxIter=10, seed=seed).fit(readers)
    ranked = _ranked_books(items, [[float(x) for x in c] for c in clusters.clusterCenters()])
    depth = read.groupBy("u").agg((F.count("*") + k).alias("depth"))
    wanted = clusters.transform(readers).join(depth, "u")
    wanted = wanted.select("u", "taste", F.explode(F.sequence(F.lit(0), _block(F.col("depth")))).alias("block"))
    unread = wanted.join(ranked, ["taste", "block"]).select("u", "b").join(read, ["u", "b"], "left_anti")

    first = unread.join(readers, "u").join(items, "b").select("u", "b", _unrolled("likes", "factors", rank).alias("score"))
    floors = top_k_per_group(first, "u", "b", "score", k).where(F.col("position") == k).select("u", F.col("score").alias("floor"))
    # a user without k unread books has no score to beat
    seekers = readers.join(floors, "u", "left").select("u", "likes", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    seekers = stored(seekers.join(depth, "u"), work + "/seekers")

    # every part of the readers meets every part of the books; a task holds one of each
    n, m = max(24, math.ceil(seekers.count() / 250_000)), math.ceil(items.count() / 250_000)
    left = seekers.select("*", _part("u", n).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("j")).groupBy("i", "j")
    right = items.select("*", _part("b", m).alias("j"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i")).groupBy("i", "j")
    scored = left.cogroup(right).applyInArrow(_best_matches, "u int, b int, score double")
    better = scored.join(read, ["u", "b"], "left_anti")
    top = top_k_per_group(better, "u", "b", "score", k)
    return top.join(users, "u").join(books, "b").select("user_id", "position", "book_id", "score")


RECOMMENDED = "user_id bigint, position int, book_id bigint, score double"


def book_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unread books per user by collaborative filtering over the
    reviews warehouse: user_id, position 1..10, book_id, score."""
    history = reading_history(upserted(spark, tables_dir, REVIEWS))
    work = run_dir(spark, "book_recommendations")
    return recommend_unread(stored(history, work + "/history"), work)
