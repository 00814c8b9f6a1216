"""Periodic runs against a plain search for every period.  All texts are made
up for the tests."""

import random

import numpy as np

from folio.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least=6, times=4):
    """Compare the words with themselves, moved by each period in turn."""
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, times * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        words = rng.choices(range(rng.choice([1, 2, 3, 5])), k=rng.randint(0, 50))
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, 7)
            for i in range(at + period, len(words)):
                words[i] = words[i - period]
        assert find_runs(np.array(words, np.int64), 6, 4) == plain_runs(words)


def test_other_limits_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(500):
        words = rng.choices(range(2), k=40)
        assert find_runs(np.array(words, np.int64), 10, 5) == plain_runs(words, 10, 5)


def test_long_repetition_is_one_run():
    words = np.tile(np.arange(7), 20_000)
    assert find_runs(words, 6, 4) == [(0, 140_000, 7)]


def test_rows_are_kept_and_only_first_periods_stay(spark):
    rows = [(1, "so  so so\tso so so it goes", "x"), (1, "so  so so\tso so so it goes", "x"), (2, None, None), (None, "", "y"), (3, "a b " * 4 + "a c", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumnRenamed("runs", "collapsed")
    found = sorted(periodic_runs(df, keep=["doc_id", "collapsed"]).collect(), key=str)
    assert found[0].asDict(True) == {"doc_id": 1, "runs": [{"start": 0, "length": 6, "period": 1}], "collapsed": "so it goes"}
    assert found[1] == found[0]
    assert {(r.doc_id, r.collapsed, len(r.runs)) for r in found[2:]} == {(2, "", 0), (None, "", 0), (3, "a b c", 1)}
    assert periodic_runs(df.limit(0)).count() == 0
