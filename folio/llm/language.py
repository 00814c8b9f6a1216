"""Language identification by a bidirectional recurrent network over bytes.

Every run of letters is read byte by byte in both directions by gated
recurrent units, and each position gets a probability per language.  A
document's probabilities are the geometric mean over all its positions.  The
network is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.quality import held_out
from folio.llm.texts import map_texts
from folio.sources.tables import read_table

UNKNOWN = "und"
#: Longer runs of letters are read in pieces of this many bytes.
LONGEST = 24

_LETTER_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def letter_runs(text: bytes) -> list[bytes]:
    """Runs of letters of UTF-8 ``text`` in lower case, in pieces of at most
    :data:`LONGEST` bytes; all characters beyond ASCII count as letters."""
    runs = text.translate(_LETTER_BYTES).split()
    if len(text) > LONGEST and max(map(len, runs), default=0) > LONGEST:
        runs = [r[i : i + LONGEST] for r in runs for i in range(0, len(r), LONGEST)]
    return runs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Two gated recurrent layers, one per direction, and a softmax per byte.

    Weights of both directions are stacked along the first axis: ``into``
    (2, 256, 3h) holds what a byte adds to the update, reset and candidate
    gates, ``over`` (2, h, 3h) what the state adds, ``out`` (2h, classes).
    """

    def __init__(self, classes: int, hidden: int = 16, seed: int = 11):
        rng, h = np.random.default_rng(seed), hidden
        self.hidden = h
        self.weights = {
            "into": rng.normal(0, 0.3, (2, 256, 3 * h)).astype(np.float32),
            "over": (rng.normal(size=(2, h, 3 * h)) / np.sqrt(h)).astype(np.float32),
            "out": (rng.normal(size=(2 * h, classes)) / np.sqrt(2 * h)).astype(np.float32),
            "bias": np.zeros(classes, np.float32),
        }

    def forward(self, x: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities (n, length, classes) and states (n, length, 2h)
        for ``x`` (n, length) of bytes."""
        w, h, (n, length) = self.weights, self.hidden, x.shape
        state = np.zeros((2, n, h), np.float32)
        states = np.empty((n, length, 2 * h), np.float32)
        for t in range(length):
            u = length - 1 - t
            given = np.stack([w["into"][0][x[:, t]], w["into"][1][x[:, u]]])
            past = state @ w["over"]
            gates = _sigmoid(given[..., : 2 * h] + past[..., : 2 * h])
            keep, reset = gates[..., :h], gates[..., h:]
            new = np.tanh(given[..., 2 * h :] + reset * past[..., 2 * h :])
            if trace is not None:
                trace.append((state, keep, reset, new, past[..., 2 * h :]))
            state = new + keep * (state - new)
            states[:, t, :h], states[:, u, h:] = state
        logits = states @ w["out"] + w["bias"]
        logits -= logits.max(-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(-1, keepdims=True)), states

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per byte and its gradients, every byte of row i having
        class ``y[i]``."""
        w, h, (n, length), trace = self.weights, self.hidden, x.shape, []
        logp, states = self.forward(x, trace)
        d = np.exp(logp)
        d[np.arange(n), :, y] -= 1
        d /= n * length
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"] = states.reshape(-1, 2 * h).T @ d.reshape(-1, d.shape[-1])
        grad["bias"] = d.sum((0, 1))
        below = d @ w["out"].T
        carried = np.zeros((2, n, h), np.float32)
        for t in reversed(range(length)):
            u = length - 1 - t
            state, keep, reset, new, past = trace[t]
            carried = carried + np.stack([below[:, t, :h], below[:, u, h:]])
            d_new = carried * (1 - keep) * (1 - new**2)
            d_keep = carried * (state - new) * keep * (1 - keep)
            d_reset = d_new * past * reset * (1 - reset)
            d_past = np.concatenate([d_keep, d_reset, d_new * reset], -1)
            d_given = np.concatenate([d_keep, d_reset, d_new], -1)
            np.add.at(grad["into"][0], x[:, t], d_given[0])
            np.add.at(grad["into"][1], x[:, u], d_given[1])
            grad["over"] += state.transpose(0, 2, 1) @ d_past
            carried = carried * keep + d_past @ w["over"].transpose(0, 2, 1)
        return float(-logp[np.arange(n), :, y].mean()), grad

    def train(self, runs: list[bytes], classes: np.ndarray, steps: int, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on batches of runs of one length, drawn as often as they occur."""
        rng = np.random.default_rng(3)
        sizes = np.array(list(map(len, runs)))
        by_size = {s: np.flatnonzero(sizes == s) for s in np.unique(sizes)}
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = by_size[sizes[rng.integers(len(sizes))]]
            rows = own[rng.integers(len(own), size=batch)]
            x = np.frombuffer(b"".join(runs[i] for i in rows), np.uint8).reshape(batch, -1)
            _, grad = self.gradients(x, classes[rows])
            for k, g in grad.items():
                m = moments[k]
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                fixed = m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-7)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * fixed


class LanguageModel:
    """Language names and the network that tells them apart."""

    def __init__(self, names: list[str], tagger: ByteTagger):
        self.names, self.tagger = names, tagger
        self._row: dict[bytes, int] = {}  # where in _sums the run's summed log-probabilities are
        self._sums = np.zeros((0, len(names)), np.float32)

    def _learn(self, runs: set[bytes]) -> None:
        """Remember the summed log-probabilities of runs not met before."""
        by_size: dict[int, list[bytes]] = {}
        for r in runs:
            by_size.setdefault(len(r), []).append(r)
        sums = [self._sums]
        for size, same in by_size.items():
            for at in range(0, len(same), 4096):
                some = same[at : at + 4096]
                x = np.frombuffer(b"".join(some), np.uint8).reshape(-1, size)
                sums.append(self.tagger.forward(x)[0].sum(1))
                self._row.update(zip(some, range(len(self._row), len(self._row) + len(some))))
        self._sums = np.concatenate(sums)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        names, scores = [], []
        read = list(map(letter_runs, texts))
        if len(self._row) > 1_000_000:
            self._row, self._sums = {}, self._sums[:0]
        self._learn(set(chain.from_iterable(read)).difference(self._row))
        for text, runs in zip(texts, read):
            if not runs or text.upper() == text.lower() and not any(map(str.isalpha, text.decode())):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self._sums[list(map(self._row.__getitem__, runs))].sum(0)
            share = np.exp((total - total.max()) / sum(map(len, runs)))
            best = int(total.argmax())
            names.append(self.names[best])
            scores.append(float(share[best] / share.sum()))
        return names, scores


def learn_languages(
    df: DataFrame, learnable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 300, max_chars: int = 20_000, steps: int = 500,
) -> LanguageModel | None:
    """Train on a sample of the ``learnable`` rows: for each language, the
    ``per_language`` rows first in the order of their hashed ids, among texts
    of at most ``max_chars``, which bounds what the driver holds.  None if
    there is no row to learn from."""
    known = df.where(learnable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.where(F.length(text_col) <= max_chars)
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = known.select(id_col, lang_col).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    ids = [r[0] for r in chosen.select(id_col).collect()]
    rows = [(lang, letter_runs(t.encode())) for lang, t in known.where(F.col(id_col).isin(ids)).select(lang_col, text_col).collect()]
    rows = [r for r in rows if r[1]]
    if not rows:
        return None
    names = sorted({lang for lang, _ in rows})
    tagger = ByteTagger(len(names))
    classes = np.repeat([names.index(lang) for lang, _ in rows], [len(runs) for _, runs in rows])
    tagger.train(list(chain.from_iterable(runs for _, runs in rows)), classes, steps)
    return LanguageModel(names, tagger)


def identify_languages(df: DataFrame, model: LanguageModel | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with ``lang_pred`` and
    ``score`` (0 to 1) of every whole text.  NULL texts, texts without a letter
    and, if ``model`` is None, all texts are 'und' with score 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        found = shared.value

        def predict(texts: list[bytes]) -> list:
            return list(found.predict(texts)) if found else [[UNKNOWN] * len(texts), [0.0] * len(texts)]

        return predict

    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    return map_texts(df, text_col, keep, "lang_pred string, score double", start)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held
    out, to route texts and to find wrong language tags."""
    documents = read_table(spark, tables_dir, "documents")
    out = held_out(parts=4, part=2)
    found = identify_languages(documents, learn_languages(documents, ~out), keep=["doc_id"])
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
