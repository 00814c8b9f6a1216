"""Byte-level BPE encoding and decoding in linear time.

Merging by rank gives the only sequence of tokens in which every two
neighbours would come out of merging on their own as those same two.  So the
encoder never merges a text: an Aho-Corasick automaton over the vocabulary,
its bytes written as Latin-1 characters, names the tokens that end at each
position, longest first, and the first one compatible with the token before
it is the last token of the text up to there.  Walking back from the end
reads off the result.  Compatibility of two tokens is worked out by real
merges, once per pair.
"""

from __future__ import annotations

import base64
import functools
import os
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from folio.llm.pieces import SPLIT_PATTERN, PartMemo
from folio.llm.texts import map_texts
from folio.sources.tables import read_table


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Plain BPE: join the lowest-ranked adjacent pair until none is left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class ByteBPE:
    """A vocabulary of byte strings with ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self._split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._compatible: dict[tuple[int, int], bool] = {}
        self._memo = PartMemo(self._ids_of_part)

    @classmethod
    @functools.cache
    def load(cls, path: str) -> ByteBPE:
        """Read a file of base64 tokens and ranks; once per worker process."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, f)})

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both gives these two tokens again.
        ``left`` is -1 at the start of a piece."""
        known = self._compatible.get((left, right))
        if known is None:
            pair = [self.tokens[i] for i in (left, right) if i >= 0]
            known = merge_by_rank(b"".join(pair), self.ranks) == pair
            if len(self._compatible) >= 1_000_000:
                self._compatible.clear()
            self._compatible[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        last = [-1] + [-2] * len(piece)  # the last token of each prefix; -2: none yet
        size = [0] * (len(piece) + 1)
        for end, (token, n) in self.automaton.iter(piece.decode("latin-1")):
            end += 1
            if last[end] == -2 and last[end - n] != -2 and self.compatible(last[end - n], token):
                last[end], size[end] = token, n
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def _ids_of_part(self, part: str) -> bytes:
        pieces = (piece.encode() for piece, _ in self._split(part))
        return np.fromiter(chain.from_iterable(map(self.encode_piece, pieces)), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special strings are ordinary text."""
        return np.frombuffer(b"".join(self._memo.of_text(text)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def bpe_round_trip(df: DataFrame, vocabulary: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with ``ids`` (the token
    ids of the whole text, array<int>) and ``decoded`` (the bytes that these
    ids stand for, equal to the text's UTF-8).

    ``vocabulary`` is the path of a file of base64 tokens and ranks that every
    worker can open.  NULL and empty texts have no ids and decode to no bytes.
    Repeated rows are each encoded; an empty table gives an empty result.
    """

    def start():
        bpe = ByteBPE.load(vocabulary)

        def encode(texts: list[bytes]) -> list:
            ids = [bpe.encode(t.decode()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids)), list(map(bpe.decode, ids))]

        return encode

    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    return map_texts(df, text_col, keep, "ids array<int>, decoded binary", start)


def encoded_documents(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes per row of
    ``documents``, to compare encodings without storing them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe_round_trip(documents, path, keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`encoded_documents` of the whole ``documents`` table."""
    return encoded_documents(spark, read_table(spark, tables_dir, "documents"))
