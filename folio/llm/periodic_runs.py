"""Passages that repeat themselves, such as a phrase written over and over.

The suffixes of a text's words are sorted, and the intervals of suffixes that
share their first words are visited from the longest shared part upwards.
Joining two intervals brings together positions that continue alike for exactly
so many words; if the words to their left differ, they are a maximal pair.  A
maximal pair whose positions are close enough to each other spans a whole run,
from its first word to its last, so that nothing needs to be extended.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from itertools import compress, count, pairwise

import numpy as np
from pyspark.sql import DataFrame

from folio.llm.texts import map_texts

RUN = "struct<start:int,length:int,period:int>"


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many first words each has in
    common with the next one.  The last word must occur nowhere else."""
    order = np.argsort(words, kind="stable")
    group = words[order]
    slots, levels, width = np.arange(len(words)), [], 1
    rank = np.empty(len(words), np.int64)
    while True:
        # a group of equal beginnings is named by its first place
        first = np.r_[True, group[1:] != group[:-1]]
        rank[order[slots]] = slots[np.flatnonzero(first)[np.cumsum(first) - 1]]
        open_ = ~(first & np.r_[first[1:], True])  # suffixes that still share their beginning
        if not open_.any():
            break
        levels.append(rank.astype(np.int32))
        slots = slots[open_]
        at = order[slots]
        group = rank[at] * len(words) + rank[at + width]
        new = np.argsort(group, kind="stable")
        order[slots], group = at[new], group[new]
        width *= 2
    shared = np.zeros(len(words), np.int64)
    a, b = order[:-1], order[1:]
    for n in range(len(levels) - 1, -1, -1):
        same = levels[n][a + shared[:-1]] == levels[n][b + shared[:-1]]
        shared[:-1] += same.astype(np.int64) << n
    return order, shared


def find_runs(words: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of the integers ``words``, sorted: stretches
    of at least ``least`` words and ``times`` periods that can't be extended."""
    if len(words) < least:
        return []
    edge = words.max() + 1
    order, shared = sorted_suffixes(np.r_[words, edge])
    # a pair at distance d spans d words more than it shares
    enough = min(max(least - d, (times - 1) * d) for d in range(1, least + 1))
    shared[shared < enough] = 0
    near = np.flatnonzero((shared > 0) | np.r_[False, shared[:-1] > 0])
    left = [-1, *words.tolist()]  # the class of a position: the word to its left
    found: dict[tuple[int, int], int] = {}
    waiting: list[tuple[list[int], int]] = []
    for at, after in zip(order[near].tolist(), shared[near].tolist()):
        interval = [at]
        while waiting and waiting[-1][1] >= after:
            other, depth = waiting.pop()
            few, many = (interval, other) if len(interval) < len(other) else (other, interval)
            # positions in between would repeat with a smaller period, so only neighbours matter
            for x in few:
                k = bisect(many, x)
                for i, j in pairwise([*many[max(k - 1, 0) : k], x, *many[k : k + 1]]):
                    d = j - i
                    if depth + d >= max(least, times * d) and left[i] != left[j]:
                        span = i, i + d + depth
                        found[span] = min(d, found.get(span, d))
            if len(few) == 1:
                insort(many, few[0])
                interval = many
            else:
                interval = sorted(many + few)
        if after:
            waiting.append((interval, after))
    return sorted((start, end - start, d) for (start, end), d in found.items())


def periodic_runs(
    df: DataFrame, text_col: str = "text", keep: list[str] | None = None, min_words: int = 6, min_times: int = 4
) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with ``runs``, every
    stretch of words that repeats with a period, as structs (start, length,
    period) sorted by start, then period, and ``collapsed``, the text's words
    with only the first period of each run, joined by one space.

    A run has at least ``min_words`` words and ``min_times`` periods; its period
    is the smallest, and no neighbouring word continues it.  Words are what white
    space separates, numbered from 0.  NULL, empty and wordless texts have no
    runs and an empty ``collapsed``; repeated rows are each searched; an empty
    table gives an empty result; kept columns named like the two new ones are
    replaced by them.
    """
    keep = [c for c in df.columns if c != text_col] if keep is None else keep

    def start():
        def search(texts: list[bytes]) -> list:
            runs, collapsed = [], []
            for text in texts:
                words = text.split()
                numbers = defaultdict(count().__next__)
                found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_words, min_times)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                if found:
                    kept = np.ones(len(words), bool)
                    for s, n, p in found:
                        kept[s + p : s + n] = False
                    words = compress(words, kept)
                collapsed.append(b" ".join(words).decode())
            return [runs, collapsed]

        return search

    return map_texts(df, text_col, keep, f"runs array<{RUN}>, collapsed string", start)
