"""Collocations against a plain count of all phrases.  All texts are made up for
the tests."""

import random
import re
from collections import Counter, defaultdict

from folio.llm.phrases import collocations, frequent_phrases
from folio.sources.workdir import run_dir

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows):
    """Counts of all phrases of up to four words, and of all words, per language."""
    phrases, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            phrases[lang or "und"].update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    return phrases, words


def expected(rows, support, most, covered=80):
    phrases, words = counted(rows)
    out = []
    for lang, f in phrases.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        held = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                if q[i:j] != q and 100 * b >= covered * f[q[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in held:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        best = enumerate(sorted(scored)[:most], 1)
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in best]
    return sorted(out)


def made_up(rng, n):
    words = ["New", "york", "CITY", "of", "the", "é", "İstanbul", "a b", "\x1f", "x"]
    joins = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"]
    return ["".join(w + rng.choice(joins) for w in rng.choices(words, range(1, 11), k=rng.randint(0, 60))) for _ in range(n)]


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["en", "de", None]), t) for t in made_up(rng, 400)]
    rows += [("en", None), (None, ""), ("fr", "only once"), ("en", "new york city hall " * 5000), ("en", "y" * 50_000)]
    df = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, text string, rank int, phrase string")
    for support, most in ((30, 2000), (7, 20)):
        found = collocations(df, run_dir(spark, "phrases"), support=support, most=most).collect()
        assert sorted(map(tuple, found)) == expected(rows, support, most)


def test_frequent_phrases_miss_none_in_any_number_of_parts(spark):
    rng = random.Random(9)
    rows = [("en", t) for t in made_up(rng, 200)]
    want = {" ".join(p): a for p, a in counted(rows)[0]["en"].items() if a >= 9 and len(p) <= 3}
    for shards in (1, 3, 50):
        df = spark.createDataFrame(rows, "lang string, text string").repartition(7)
        phrases, _ = frequent_phrases(df, run_dir(spark, "phrases"), support=9, longest=3, shards=shards)
        assert {r.phrase: r["count"] for r in phrases.collect()} == want


def test_no_texts(spark):
    df = spark.createDataFrame([(None, None)], "lang string, text string")
    assert collocations(df.limit(0), run_dir(spark, "phrases")).count() == 0
    assert collocations(df, run_dir(spark, "phrases")).count() == 0
