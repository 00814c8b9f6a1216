"""Near duplicates, repeated passages and fingerprints against brute force."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from folio.llm.fingerprint import differences, document_fingerprints, fingerprint, from_fingerprint, peeled, sketch
from folio.llm.repeated_passages import repeated_passages
from folio.llm.simhash import near_duplicates, near_links, simhash
from folio.sources.workdir import run_dir


def groups(items, links):
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    found = defaultdict(set)
    for x in items:
        found[find(x)].add(x)
    return sorted(map(sorted, found.values()))


def test_trie_join_links_all_near_fingerprints(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(10):
            prints.add(x - (1 << 63))
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    prints = sorted(prints)
    want = groups(prints, [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])
    df = spark.createDataFrame([(x,) for x in prints * 2], "fingerprint long")
    for most in (10_000, 5):  # whole tries, and tries cut again and again
        assert groups(prints, near_links(df, run_dir(spark, "links"), most=most).collect()) == want


def test_near_duplicates_with_odd_rows(spark):
    rows = [(5, None), (3, ""), (4, "\n"), (9, "A b c d"), (7, "a  b\tc D"), (7, "a b c d"), (None, "a b c d"), (8, "other words here now")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS component_id")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(df, run_dir(spark, "near")).collect())
    assert got == [(0, 7), (3, 3), (4, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 7)]
    assert near_duplicates(df.limit(0), run_dir(spark, "near")).collect() == []
    assert simhash(b" ") == 0


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = [rng.choices(vocabulary, k=rng.randint(5, 30)) for _ in range(20)]
    docs = {}
    for i in range(200):
        words = [w for _ in range(rng.randint(0, 6)) for w in (rng.choice(shared) if rng.random() < 0.5 else rng.choices(vocabulary, k=9))]
        docs[i] = docs[rng.randrange(i)] if i and rng.random() < 0.2 else words
    least = 12
    holders = defaultdict(set)
    for i, w in docs.items():
        for a in range(len(w) - least + 1):
            holders[tuple(w[a : a + least])].add(i)
    want = defaultdict(set)
    for i, w in docs.items():
        for a in range(len(w) - least + 1):
            if min(holders[tuple(w[a : a + least])]) < i:
                want[i] |= set(range(a, a + least))
    rows = [(i, " ".join(w)) for i, w in docs.items()] + [(900, None), (901, ""), (None, " ".join(docs[3]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = defaultdict(set)
    for r in repeated_passages(df, run_dir(spark, "passages"), min_words=least).collect():
        assert r.first_id < r.doc_id
        got[r.doc_id] |= set(range(r.start, r.end))
    assert got == want


def test_passages_whose_opening_stands_earlier_too(spark):
    # of each pair of documents, the first also has the passage's opening on its own; all words are made up
    rng = random.Random(6)
    rows, want = [], []
    for i in range(0, 400, 2):
        opening, rest, *other = ([f"{rng.getrandbits(40):x}" for _ in range(n)] for n in (40, rng.choice([12, 35]), 30, 30, 30))
        passage = opening + rest
        rows += [(i, " ".join(other[0] + opening + other[1] + passage)), (i + 1, " ".join(other[2] + passage))]
        want.append((i + 1, 30, 30 + len(passage), i))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages(df, run_dir(spark, "passages")).collect())) == want


def test_peeling_gives_all_differences_back(spark):
    rng = random.Random(1)
    words = [rng.getrandbits(64) - (1 << 63) for _ in range(3000)] + [0, -1]
    rows = []
    for i in range(150):
        a = set(rng.sample(words[:90], rng.randint(0, 60)))
        b = set(rng.sample(words[:90], rng.randint(0, 60))) if i % 2 else a ^ set(rng.sample(words, rng.randint(0, 5)))
        rows.append((i, sorted(a), sorted(b)))
    rows += [(900, words, words[:1500]), (901, [], []), (902, [], words[:1])]
    want = {(i, k, k in a) for i, a, b in rows for k in set(a) ^ set(b)}
    df = spark.createDataFrame(rows, "id long, a array<long>, b array<long>")
    for per_sketch in (6, 100):  # parts of 100 need larger sketches
        got = [tuple(r) for r in differences(df, ["id"], per_sketch).collect()]
        assert len(got) == len(want) and set(got) == want


def test_cells_that_only_seem_to_hold_one_digest(spark):
    # among this many pairs some cells of several digests have a fitting check value by chance
    keys = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.xxhash64("id", i))
    pairs = spark.range(60_000, numPartitions=8).select("id", F.slice(keys, 1, 6).alias("a"), F.slice(keys, 7, 6).alias("b"))
    found = pairs.select("*", peeled(sketch(F.col("a")), sketch(F.col("b"))).alias("found")).where("found IS NOT NULL")
    wrong = found.where("array_sort(found.only_a) != array_sort(a) OR array_sort(found.only_b) != array_sort(b)")
    assert wrong.count() == 0


def test_stored_fingerprints_of_versions_give_their_changes(spark):
    rng = random.Random(2)
    rows = []
    for i in range(200):
        old = {rng.getrandbits(64) - (1 << 63) for _ in range(rng.choice([0, 3, 40, 700]))}
        new = set(list(old)[rng.randint(0, 2) :]) | {rng.getrandbits(63) for _ in range(rng.randint(0, 2))}
        rows.append((list(old), list(new)))
    df = spark.createDataFrame(rows, "old array<long>, new array<long>")
    prints = df.select("*", fingerprint(F.col("old")).alias("was"), fingerprint(F.col("new")).alias("is"))
    found = prints.select("*", peeled(from_fingerprint(F.col("was")), from_fingerprint(F.col("is"))).alias("found")).collect()
    assert {len(r.was) for r in found} == {264}
    known = [r for r in found if r.found]
    assert len(known) >= 0.9 * len(found)
    for r in known:
        assert set(r.found.only_a) == set(r.old) - set(r.new) and set(r.found.only_b) == set(r.new) - set(r.old)


def test_fingerprints_of_edited_texts(spark, tmp_path):
    long = "\n".join(f"Paragraph {i} of a made-up text." for i in range(40))
    docs = {3: long, 10: None, 11: "😀é", 20: long, 21: "x"}
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(docs)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = docs[i] or "", docs[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].fingerprint == got[20].fingerprint != got[21].fingerprint
    assert 0.4 < got[3].near_edited < 0.6 and got[3].near_next == 0
