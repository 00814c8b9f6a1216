"""Finding and removing passages of benchmark items in training documents.

The items go into a generalised suffix automaton over their words.  Each
document is streamed through it word by word; the automaton always knows the
longest run of words ending here that some item has too.  Where that run
reaches the length of a window, the state names the items concerned.  A large
benchmark is dealt into parts with an automaton each, one in memory at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.texts import map_texts
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

#: Digits, letters in lower case, and all bytes of characters beyond ASCII; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``: runs of 0-9, a-z and characters beyond ASCII,
    with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the windows of each.

    A window is ``width`` consecutive words of an item, or the whole of a
    shorter item.  ``marks[state]`` has the windows that end in the state's own
    sequences as (length, item), ``up[state]`` the next shorter state that has
    any window, itself excluded.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.least = min((min(width, len(words)) for _, words in items if words), default=width)
        self.marks: dict[int, set[tuple[int, int]]] = {}
        for item, words in items:
            self._mark(item, words, min(width, len(words)))
        order = sorted(range(len(self.link)), key=self.length.__getitem__)
        self.up = [0] * len(order)
        for s in order[1:]:
            parent = self.link[s]
            self.up[s] = parent if parent in self.marks else self.up[parent]

    def _new(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence at ``last`` and then ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        made = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = made
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[made] = known if fits else self._clone(last, word, known)
        return made

    def _clone(self, at: int, word: bytes, state: int) -> int:
        """Split off the sequences of ``state`` that are no longer than the one
        that reaches it from ``at``."""
        twin = self._new(self.length[at] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = twin
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = twin
            at = self.link[at]
        return twin

    def _mark(self, item: int, words: list[bytes], width: int) -> None:
        for state, length, _ in self.walk(words):
            while self.length[self.link[state]] >= width:  # the window's own state is further up
                state = self.link[state]
            if length >= width > 0:
                self.marks.setdefault(state, set()).add((width, item))

    def walk(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each position where the match is as long as the shortest window:
        the state, the length of the longest match that ends there, and the
        position."""
        follow, link, length, least = self.next, self.link, self.length, self.least
        state = run = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            run += 1
            if run >= least:
                yield state, run, i

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of ``words`` covered by windows, merged (end exclusive), and
        the items that these windows belong to."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        marks, up = self.marks, self.up
        for state, run, i in self.walk(words):
            widest = 0
            if state in marks:
                for width, item in marks[state]:
                    if width <= run:
                        widest = max(widest, width)
                        items.add(item)
            state = up[state]
            while state:
                for width, item in marks[state]:
                    widest = max(widest, width)
                    items.add(item)
                state = up[state]
            if widest:
                start = i + 1 - widest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


class Items:
    """Benchmark items (name, text).  Only these travel to the workers; each
    builds the automaton when it first needs it."""

    def __init__(self, rows: list[tuple[str, str]], width: int):
        self.rows, self.width = rows, width

    @cached_property
    def automaton(self) -> ItemAutomaton:
        return ItemAutomaton([(i, words_of(text.encode())) for i, (_, text) in enumerate(self.rows)], self.width)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """:meth:`ItemAutomaton.search` with the items' sorted names."""
        spans, found = self.automaton.search(words)
        return spans, sorted({self.rows[i][0] for i in found})


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, those that overlap or touch as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    return joined


def _structs(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": a, "end": b} for a, b in spans]


def _measures(text: bytes, n_words: int, spans: list[tuple[int, int]]) -> tuple:
    """``n_words``, ``n_hit``, ``spans`` and ``cut_text`` of a text."""
    return n_words, sum(b - a for a, b in spans), _structs(spans), without_spans(text, spans) if spans else None


_SPANS = "array<struct<start:int,end:int>>"
_MEASURES = f"n_words long, n_hit long, spans {_SPANS}, cut_text string"


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of word positions."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def benchmark_hits(
    df: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    part_bytes: int = 4_000_000,
) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with, for every whole
    text, ``n_words``, ``n_hit`` (words inside item windows), ``spans`` (these
    words' positions, merged, end exclusive), ``items`` (ids, as sorted
    strings, of the items whose windows occur) and ``cut_text`` (the text
    without the spans; NULL if there are none).

    Items are dealt into parts of about ``part_bytes`` of text, as an automaton
    takes some 85 times the memory of its text.  All texts are streamed through
    every part, and what the parts find is put together, so that the result is
    the same for any number of parts.  NULL or wordless texts and items match
    nothing; an item without an id is named ''; items that share an id count as
    one.  Empty tables give no rows or no hits.
    """
    spark = df.sparkSession
    items = items.select(item_id, item_text).where(F.col(item_text).isNotNull())
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    keep = [c for c in keep if c not in ("n_words", "n_hit", "spans", "items", "cut_text")]
    columns = [*[F.col(f"`{c}`") for c in keep], "n_words", "n_hit", "spans", "items", "cut_text"]

    def part(n: int):
        rows = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(parts)) == n).collect()
        return spark.sparkContext.broadcast(Items([("" if i is None else str(i), text) for i, text in rows], width))

    if parts == 1:
        shared = part(0)

        def whole():
            def search(texts: list[bytes]) -> list:
                lists = list(map(words_of, texts))
                hits = list(map(shared.value.search, lists))
                made = [_measures(t, len(words), spans) for t, words, (spans, _) in zip(texts, lists, hits)]
                return [*([m[i] for m in made] for i in range(4)), [names for _, names in hits]]

            return search

        return map_texts(df, text_col, keep, f"{_MEASURES}, items array<string>", whole).select(columns)

    work = run_dir(spark, "benchmark_hits")
    needed = [F.col(f"`{c}`") for c in dict.fromkeys([*keep, text_col])]
    docs = stored(df.select(*needed, F.monotonically_increasing_id().alias("_number")), work + "/texts")

    def searched(n: int) -> DataFrame:
        shared = part(n)

        def start():
            def search(texts: list[bytes]) -> list:
                hits = [shared.value.search(words_of(t)) for t in texts]
                return [[_structs(spans) for spans, _ in hits], [names for _, names in hits]]

            return search

        found = map_texts(docs, text_col, ["_number"], f"_spans {_SPANS}, _items array<string>", start)
        found = stored(found.where(F.size("_spans") > 0), f"{work}/part_{n}")
        shared.unpersist()
        return found

    found = reduce(DataFrame.unionByName, map(searched, range(parts))).groupBy("_number").agg(
        F.array_join(F.flatten(F.collect_list(F.transform("_spans", lambda s: F.concat_ws(" ", s["start"], s["end"])))), " ").alias("_spans"),
        F.flatten(F.collect_list("_items")).alias("_items"),
    )

    def together():
        def measure(texts: list[bytes]) -> list:
            made = []
            for text in texts:
                ends, _, text = text.partition(b"\n")
                ends = list(map(int, ends.split()))
                made.append(_measures(text, len(words_of(text)), joined_spans(list(zip(ends[::2], ends[1::2])))))
            return [[m[i] for m in made] for i in range(4)]

        return measure

    spans_first = F.concat(F.coalesce("_spans", F.lit("")), F.lit("\n"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    both = docs.join(found, "_number", "left").withColumn("_both", spans_first)
    names = F.array_sort(F.array_distinct(F.coalesce("_items", F.array().cast("array<string>"))))
    return map_texts(both, "_both", [*keep, "_items"], _MEASURES, together).withColumn("items", names).select(columns)


def decontaminated(
    df: DataFrame, items: DataFrame, text_col: str = "text", max_coverage: float = 0.5, **options
) -> DataFrame:
    """``df`` without its benchmark passages: they are cut from the texts, and
    rows with more than ``max_coverage`` of their words in such passages go
    altogether.  Columns and all other rows, NULL texts included, stay."""
    # the row travels as one column, so that none of its names can clash with those of the search
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    found = benchmark_hits(rows, items, "text", keep=["row"], **options)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    text = F.coalesce("cut_text", F.col("row")[text_col]).alias(text_col)
    return kept.select(*[text if c == text_col else F.col("row")[c].alias(c) for c in df.columns])


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of passages from the benchmark."""
    found = benchmark_hits(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
