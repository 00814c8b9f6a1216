"""Token counts of whole texts under a byte-level BPE vocabulary.

Only the number of tokens is worked out: each piece of text starts as one
symbol per byte, held in a linked list, and a heap yields its lowest-ranked
adjacent pair until no pair can merge.  Every merge removes one symbol, so the
count is the initial symbols minus the merges; no token ids are made.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from folio.llm.pieces import PartMemo
from folio.llm.texts import map_texts
from folio.sources.tables import read_table


def count_after_merges(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Tokens left of ``symbols`` once all merges in ``ranks`` are done, the
    lowest rank first and the leftmost among equals."""
    n = len(symbols)
    symbol: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i, pair in enumerate(pairwise(symbols)) if (r := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbol[i] is None or ranks.get((symbol[i], symbol[j])) != rank:
            continue  # one of the two has merged with another since
        merged = symbol[i] = symbol[i] + symbol[j]
        symbol[j] = None
        after[i] = k = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (r := ranks.get((merged, symbol[k]))) is not None:
                heapq.heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbol[h], merged))) is not None:
            heapq.heappush(heap, (r, h))
    return n - merges


@functools.cache
def _vocabulary(path: str) -> tuple[PartMemo, list[str]]:
    """The memo of counts and the special strings; once per worker process."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    ranks = {tuple(pair): i for i, pair in enumerate(stored["model"]["merges"])}
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    @functools.lru_cache(500_000)  # parts of a text differ more in punctuation than in words
    def remembered(piece: str) -> int:
        return count_after_merges(piece, ranks)

    def count(piece: str) -> int:  # long pieces would fill the memory, and hardly occur twice
        return remembered(piece) if len(piece) <= 100 else count_after_merges(piece, ranks)

    memo = PartMemo(lambda part: sum(count(piece) for piece, _ in split(part)))
    return memo, [t["content"] for t in stored["added_tokens"]]


def count_tokens(text: str, path: str) -> int:
    """Tokens of ``text``; a special string of the vocabulary counts as one."""
    memo, special = _vocabulary(path)
    parts = [text]
    for s in special:
        parts = [x for p in parts for x in p.split(s)] if s in text else parts
        # each cut stands for one special token
    return sum(sum(memo.of_text(p)) for p in parts) + len(parts) - 1


def token_counts(
    df: DataFrame, vocabulary: str, text_col: str = "text", keep: list[str] | None = None, limit: int = 512
) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file (.json) that
    every worker can open.  NULL counts as an empty text: no bytes, no tokens.
    Repeated rows are each counted; an empty table gives an empty result.
    """

    def start():
        def count(texts: list[bytes]) -> list:
            return [list(map(len, texts)), [count_tokens(t.decode(), vocabulary) for t in texts]]

        return count

    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    counted = map_texts(df, text_col, keep, "n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, to plan batches and context lengths."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, tables_dir, "documents"), path, keep=["doc_id"])
