"""A learned quality score for documents.

Texts are described by a few statistics.  Random Fourier features of these
approximate a Gaussian kernel; their normal equations are summed over the
partitions, so the ridge fit on the driver has the same small size for any
number of labelled rows.  Scores of rows that a fold's fit hasn't seen then
calibrate the result to probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.texts import map_texts
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

#: Classes of bytes whose shares describe a text.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?",
                b"#$%&*", b"|<>{}[]=_/\\~^", bytes(range(128, 256)))
N_STATISTICS = len(BYTE_CLASSES) + 7
FOLDS = 4
BINS = 1000

_CLASS = np.array([[b in c for c in BYTE_CLASSES] for b in range(256)], np.float64)


def statistics(text: bytes) -> np.ndarray:
    """Size, shares of byte classes and measures of repetition of a text."""
    size, words, lines = max(len(text), 1), text.split(), text.split(b"\n")
    n = max(len(words), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS / size
    again = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(not w[-2:].isalnum() and w[-2:].isascii() and len(w) > 2 for w in words)
    return np.r_[
        shares, np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n**0.8,
        again / n, marked / n, len(set(lines)) / len(lines),
    ]


def with_statistics(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``statistics`` (array<double>) of whole texts."""

    def start():
        return lambda texts: [[statistics(t) for t in texts]]

    return map_texts(df, text_col, keep, "statistics array<double>", start)


@dataclass
class QualityModel:
    """Kernel features, ridge weights (one column per left-out fold, the last
    for all rows) and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    score: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        z = np.cos(x @ self.frequency + self.phase) * np.sqrt(2 / len(self.phase))
        return np.c_[z, np.ones(len(z))]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for rows of statistics."""
        return np.interp(self.features(x) @ self.weights[:, -1], self.raw, self.score)


def pooled(x: np.ndarray, total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Lines (mean ``x``, ``total``, ``good``) of pools along ``x`` whose share of
    good never falls, made by joining neighbours that violate the order."""
    pools: list[list[float]] = []
    for xi, n, k in zip(x, total, good):
        pools.append([xi * n, n, k])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    xs, n, k = np.array(pools).T
    return np.array([xs / n, n, k])


def isotonic(x: np.ndarray, total: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of ``good`` in ``total`` along ``x``: the pools' mean
    x and share.  Each pool is drawn a little towards the overall share, small
    ones most, which can break the order, so they are pooled once more."""
    xs, n, k = pooled(x, total, good)
    xs, n, k = pooled(xs, n + 0.5, k + 0.5 * k.sum() / n.sum())
    return xs, k / n


def fit_quality(
    labelled: DataFrame, label_col: str, features: int = 192, width: float = 1.0, ridge: float = 1e-4, seed: int = 7
) -> QualityModel:
    """Fit on all rows of ``labelled`` (``statistics`` and a 0/1 label; rows
    with a NULL label are left out).  ``width`` is the kernel's, in units of
    the square root of the number of statistics.  Without any labelled row
    every text scores 0.5."""
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        "statistics", F.col(label_col).cast("double").alias("label"),
        F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    each = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = rows.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    rng = np.random.default_rng(seed)
    frequency = rng.normal(size=(N_STATISTICS, features)) / (width * np.sqrt(N_STATISTICS))
    phase = rng.uniform(0, 2 * np.pi, features)
    size = features + 1
    model = QualityModel(np.zeros(1), np.ones(1), frequency, phase, np.zeros((size, FOLDS + 1)), np.zeros(1), np.full(1, 0.5))
    if not moments[0]:
        return model
    model.mean = np.array(moments[1 : N_STATISTICS + 1])
    model.scale = np.maximum(np.array(moments[N_STATISTICS + 1 :]), 1e-6)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, size, size + 1))
        for frame in frames:
            z = model.features(np.stack(frame["statistics"]))
            zy = np.c_[z, frame["label"]]
            for f in range(FOLDS):
                own = frame["fold"] == f
                sums[f] += z[own].T @ zy[own]
        for f in range(FOLDS):
            yield pd.DataFrame({"fold": f, "line": range(size), "terms": list(sums[f])})

    summed = (
        rows.mapInPandas(equations, "fold int, line int, terms array<double>")
        .groupBy("fold", "line").agg(Summarizer.sum(array_to_vector("terms")).alias("terms"))
    )
    by_fold = np.zeros((FOLDS, size, size + 1))
    for fold, line, terms in summed.collect():
        by_fold[fold, line] = terms.toArray()
    whole = by_fold.sum(0)
    for f, left in enumerate([*(whole - by_fold), whole]):
        n = max(left[-1, size - 1], 1)
        penalty = np.diag([ridge * n] * features + [1e-9 * n])
        model.weights[:, f] = np.linalg.solve(left[:, :size] + penalty, left[:, size])

    def unseen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = (model.features(np.stack(frame["statistics"])) * model.weights[:, frame["fold"]].T).sum(1)
            yield pd.DataFrame({"bin": np.clip(raw * BINS, -BINS, 2 * BINS).round().astype(int), "label": frame["label"]})

    bins = rows.mapInPandas(unseen, "bin int, label double").groupBy("bin").agg(F.count("*"), F.sum("label"))
    x, total, good = np.array(sorted(map(tuple, bins.collect())), float).T
    model.raw, model.score = isotonic(x / BINS, total, good)
    return model


def quality_scores(df: DataFrame, model: QualityModel) -> DataFrame:
    """``df`` with ``score`` in place of its column ``statistics``."""
    names = [c for c in df.columns if c not in ("statistics", "score")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["statistics"]) if len(frame) else np.zeros((0, N_STATISTICS))
            yield frame[names].assign(score=model.scores(x))

    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in names)
    return df.select(*names, "statistics").mapInPandas(run, f"{kinds}{', ' * bool(names)}score double")


def held_out(id_col: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """Whether a row belongs to the part that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, work: str) -> tuple[QualityModel, DataFrame]:
    """A model learned from the labelled documents that aren't held out, and
    the table (doc_id, statistics) of all of them."""
    described = stored(with_statistics(documents, "text", ["doc_id"]), work + "/statistics")
    known = labels.where(~held_out()).select("doc_id", "quality")
    return fit_quality(described.join(known, "doc_id"), "quality"), described


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is worth training on; NULL and empty
    texts are scored as texts of no characters.  Rows scoring at least 0.3 are
    predicted good."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model, described = learn_quality(documents, labels, run_dir(spark, "document_quality"))
    scored = quality_scores(described, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, work: str, least: float = 0.3) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text scores at least
    ``least``, by a model learned from the labelled ones among them.  NULL and
    empty texts are scored as texts of no characters; repeated rows share one
    fate; without labelled documents every row scores 0.5 and so stays."""
    # joining statistics with the labels moves far less than joining texts with them
    model, _ = learn_quality(documents, labels, work)

    def start():
        return lambda texts: [model.scores(np.stack([statistics(t) for t in texts]))]

    # the row travels as one column, so that none of its names can clash with the score
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text")
    kept = map_texts(rows, "text", ["row"], "score double", start).where(F.col("score") >= least)
    return kept.select(*[F.col("row")[c].alias(c) for c in documents.columns])
