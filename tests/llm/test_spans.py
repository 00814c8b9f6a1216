"""Personal data, secrets and benchmark passages against plain searches.
All texts, credentials included, are made up for the tests."""

import random
import re

from folio.llm.credentials import ALWAYS, find_secrets, masked
from folio.llm.decontaminate import ItemAutomaton, benchmark_hits, decontaminated, words_of
from folio.llm.personal_data import find_personal_data, luhn, personal_data
from folio.sources.workdir import run_dir

PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
}


def test_personal_data_equals_plain_patterns():
    rng = random.Random(2)
    parts = ["1", "25", ".", "-", " ", "+", "a", "@", "b.c", "é", "4111111111111111", "(", "+1 (366) 555-9807", "x@y.z", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = [
            (m.start(), m.end(), kind)
            for kind, (pattern, valid) in PERSONAL.items()
            for m in re.finditer(pattern, text)
            if valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        assert [s for s in find_personal_data(text) if s[2] in PERSONAL] == sorted(want, key=lambda s: (s[0], list(PERSONAL).index(s[2])))


def test_accounts_and_personal_addresses(spark):
    text = "IBAN: GB82 WEST 1234 5698 7654 32, IBAN: GB83 WEST 1234 5698 7654 32, https://e.org/users/bob https://e.org/about"
    df = spark.createDataFrame([(None, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [text[s.start : s.end] for s in r.found] for r in personal_data(df).collect()}
    assert found == {None: ["GB82 WEST 1234 5698 7654 32", "https://e.org/users/bob"], 2: []}


def test_secrets_equal_plain_patterns(spark):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    rng = random.Random(1)
    parts = ["password", "Token", "=", ":", '"', " ", "AKIA", "ABCDEF0123", "deadbeef" * 2, "0" * 16, "é", "😀", "x", "api_key", "secret = abcdefgh"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000))]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = find_secrets(df, run_dir(spark, "secrets"), keep=["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = [
            (m.start(), i, m.end())
            for i, (pattern, group, least) in enumerate(patterns.values())
            for m in re.finditer(pattern, texts[r.doc_id] or "", re.ASCII)
            if len(m[group]) >= least
        ]
        assert [(s.start, ALWAYS.index(s.kind), s.end) for s in r.secrets if s.kind in ALWAYS] == sorted(want)


def test_widely_copied_strings_are_not_live(spark):
    own, copied = "qL7vX2mN9bT4cR8kZ1wY6pHd", "aB3dE5fG7hJ9kL1mN2pQ4rSt"
    rows = [(i, f"see {copied}", f"s{i}") for i in range(5)] + [(9, f"use {own} now", "s1"), (10, "clean text", "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [(s.kind, s.owners) for s in r.secrets] for r in find_secrets(df, run_dir(spark, "live")).collect()}
    assert found == {**{i: [] for i in range(5)}, 9: [("random", 1)], 10: []}
    after = {r.doc_id: r.text for r in masked(df, run_dir(spark, "masked")).collect()}
    assert after == {**{i: t for i, t, _ in rows}, 9: "use [secret] now"}


def test_strings_copied_throughout_one_source_are_not_live(spark):
    copied = "qL7vX2mN9bT4cR8kZ1wY6pHd"
    df = spark.createDataFrame([(i, f"see {copied} password = {copied}", "s") for i in range(4)], "doc_id long, text string, source string")
    for most, kinds in ((4, ["assign", "random", "random"]), (3, ["assign"])):
        for r in find_secrets(df, run_dir(spark, "copied"), max_repositories=most).collect():
            assert sorted(s.kind for s in r.secrets) == kinds
            assert {(s.owners, s.repositories, s.live) for s in r.secrets} == {(1, 4, most == 4)}


def test_stages_leave_columns_of_any_name_alone(spark):
    names = ["_row", "_by", "_found", "_text", "secrets", "n_words", "n_hit", "spans", "items", "cut_text", "row", "whole", "a.b"]
    item = " ".join(f"i{n}" for n in range(10))
    texts = [f"password = hunter2hunter2 {item} " + "and so on " * 9, None, ""]
    df = spark.createDataFrame([(n, t, "s", *names) for n, t in enumerate(texts)], ["doc_id", "text", "source", *names])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    want = [f"[secret] {item} " + "and so on " * 9, None, ""]
    after = masked(df, run_dir(spark, "names"))
    assert after.columns == df.columns
    assert sorted(map(tuple, after.collect())) == [(n, t, "s", *names) for n, t in enumerate(want)]
    for size in (1000, 10):
        after = decontaminated(df, items, part_bytes=size)
        assert after.columns == df.columns
        assert sorted((r.doc_id, *r[2:]) for r in after.collect()) == [(n, "s", *names) for n in range(3)]


def test_benchmark_windows_equal_brute_force():
    rng = random.Random(5)

    def text(most):
        return " ".join(rng.choice(["a", "B", "é", "c1", "-", ".d"]) for _ in range(rng.randint(0, most)))

    for _ in range(1500):
        width, items, words = rng.randint(1, 4), [words_of(text(8).encode()) for _ in range(rng.randint(0, 5))], words_of(text(30).encode())
        hit, found = set(), set()
        for i, item in enumerate(items):
            k = min(width, len(item))
            for a in range(len(item) - k + 1) if k else ():
                for b in range(len(words) - k + 1):
                    if words[b : b + k] == item[a : a + k]:
                        found.add(i)
                        hit |= set(range(b, b + k))
        spans, named = ItemAutomaton(list(enumerate(items)), width).search(words)
        assert {x for a, b in spans for x in range(a, b)} == hit and named == found


def test_benchmark_passages_are_cut(spark):
    item = "one two three four five six seven eight nine ten eleven"
    filler = " ".join(f"w{i}" for i in range(30))
    docs = [(1, f"{filler} {item.upper()}! End."), (2, item), (3, "clean"), (4, None), (4, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n_hit")
    items = spark.createDataFrame([(7, item), (None, None), (8, "")], "item_id long, text string")
    assert {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_hits(df, items).collect()} == {1: (11, ["7"]), 2: (11, ["7"]), 3: (0, []), 4: (0, [])}
    left = decontaminated(df, items)
    assert left.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in left.collect() if r.text) == [(1, f"{filler} ! End."), (3, "clean")]
    assert benchmark_hits(df, items.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_in_parts_gives_the_same(spark):
    rng = random.Random(8)
    vocabulary = ["a", "B", "é", "c1", "-", ".d", "\n"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)]
    df = spark.createDataFrame([(i % 250, t) for i, t in enumerate([None, *texts])], "doc_id long, text string")
    names = [None, *range(30), 3]
    items = spark.createDataFrame([(i, " ".join(rng.choices(vocabulary, k=9))) for i in names], "item_id long, text string")
    whole, parts = (benchmark_hits(df, items, width=4, part_bytes=n) for n in (10_000, 60))
    assert whole.columns == parts.columns
    found = sorted(map(repr, whole.collect()))
    assert found == sorted(map(repr, parts.collect())) and any("start" in r for r in found)
    cut = [sorted(map(repr, decontaminated(df, items, width=4, part_bytes=n).collect())) for n in (10_000, 60)]
    assert cut[0] == cut[1]
