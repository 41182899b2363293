"""Quality classifier: a generalised additive model with pairwise interactions.

Boosting visits the features in turn and fits a shallow tree on one feature at
a time; the trees of a feature add up to one lookup table over its bins.  Then
pairs of features get two-dimensional tables in the same way.  A score is a
sum of table entries, so it can be explained feature by feature and computed
for many documents with a few array additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.hashing import Words, slices
from estatelake.session import ship_package
from estatelake.sources.tables import table_path

# Documents used to fit the model: a bounded sample of the labelled ones.
MAX_FIT_DOCUMENTS = 20_000

# A document is kept when its score reaches this value.
KEEP_SCORE = 0.7

FEATURES = ["log_bytes", "mean_word_bytes", "long_word_share", "distinct_word_share",
            "repeated_word_share", "upper_share", "digit_share", "symbol_share", "stop_mark_share",
            "pipe_share", "line_feeds_per_word", "non_ascii_share", "most_common_symbol_share",
            "capital_word_share"]


def _byte_classes() -> np.ndarray:
    """Byte -> class: 0 letter, 1 upper-case, 2 digit, 3 blank, 4 stop mark, 5 pipe, 6 symbol, 7 non-ASCII."""
    classes = np.full(256, 6, dtype=np.uint8)
    for b in range(256):
        c = chr(b)
        if b >= 128:
            classes[b] = 7
        elif c.isupper():
            classes[b] = 1
        elif c.isalpha():
            classes[b] = 0
        elif c.isdigit():
            classes[b] = 2
        elif c.isspace():
            classes[b] = 3
        elif c in ".,;:!?'\"()-":
            classes[b] = 4
        elif c == "|":
            classes[b] = 5
    return classes


CLASSES = _byte_classes()
SYMBOLS = np.flatnonzero((CLASSES >= 4) & (CLASSES <= 6))


def text_features(texts: list[str]) -> np.ndarray:
    """Feature matrix of whole texts, one row per text; an empty text has zeros."""
    data = [t.encode("utf-8", "replace") for t in texts]
    out = np.zeros((len(data), len(FEATURES)))
    for a, b in slices(data):
        words = Words(data[a:b])
        sizes = words.ends - words.starts
        raw = np.frombuffer(words.data, np.uint8)
        capital = CLASSES[raw[words.starts]] == 1
        for k in range(b - a):
            own = raw[words.offsets[k]:words.offsets[k + 1] - 1]
            if not len(own):
                continue
            by_byte = np.bincount(own, minlength=256)
            n = np.bincount(CLASSES, weights=by_byte, minlength=8) / len(own)
            lo, hi = words.bounds[k], words.bounds[k + 1]
            count = max(1, hi - lo)
            hashes, length = words.hashes[lo:hi], sizes[lo:hi]
            out[a + k] = [np.log1p(len(own)), length.sum() / count, (length > 20).sum() / count,
                          len(np.unique(hashes)) / count, (hashes[1:] == hashes[:-1]).sum() / count,
                          n[1], n[2], n[6], n[4], n[5], by_byte[10] / count, n[7],
                          by_byte[SYMBOLS].max() / len(own), capital[lo:hi].sum() / count]
    return out


@dataclass
class AdditiveModel:
    """Bin edges per feature, a lookup table per feature and per pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _split_values(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, int]:
    """Best cut of a row of bins into two leaves: gain and position."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g ** 2 / (left_h + smooth) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + smooth)
    cut = int(gain.argmax())
    return float(gain[cut]), cut + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """A regression tree over ordered bins, as the value of each bin."""
    if depth == 0 or len(g) < 2:
        return np.full(len(g), g.sum() / (h.sum() + smooth))
    _, cut = _split_values(g, h, smooth)
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1, smooth), _tree(g[cut:], h[cut:], depth - 1, smooth)])


def _pair_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """A tree over two features: a cut on one, then on the other on each side; values and gain."""
    best = (None, -np.inf)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        if a.shape[0] < 2 or a.shape[1] < 2:
            continue
        _, cut = _split_values(a.sum(axis=1), b.sum(axis=1), smooth)
        table, gain = np.zeros(a.shape), 0.0
        for side in (slice(0, cut), slice(cut, None)):
            part_gain, inner = _split_values(a[side].sum(axis=0), b[side].sum(axis=0), smooth)
            gain += part_gain
            for half in (slice(0, inner), slice(inner, None)):
                table[side, half] = a[side, half].sum() / (b[side, half].sum() + smooth)
        if gain > best[1]:
            best = (table.T if turned else table, gain)
    return best


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 50,
                       n_pairs: int = 6, max_bins: int = 32, rate: float = 0.15,
                       smooth: float = 5.0) -> AdditiveModel:
    """Fit by cyclic boosting on the log-loss; only one kind of label gives a constant model."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(y), model.intercept)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = gradients()
            step = rate * _tree(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)), 2, smooth)
            table += step
            total += step[b[:, j]]

    def grids(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        flat = b[:, i] * shape[1] + b[:, j]
        g, h = gradients()
        return (np.bincount(flat, g, shape[0] * shape[1]).reshape(shape),
                np.bincount(flat, h, shape[0] * shape[1]).reshape(shape))

    candidates = [(i, j) for i in range(x.shape[1]) for j in range(i) if len(edges[i]) and len(edges[j])]
    model.pairs = sorted(candidates, key=lambda p: -_pair_tree(*grids(*p), smooth)[1])[:n_pairs]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(pair_rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = rate * _pair_tree(*grids(i, j), smooth)[0]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` labelled documents outside the held-out quarter, chosen by a hash of the id."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna() \
        .filter(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                      limit: int = MAX_FIT_DOCUMENTS) -> AdditiveModel:
    """Fit the model on at most about ``limit`` labelled documents; only their features are collected."""
    ship_package(docs.sparkSession)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(list(x))],
                                             names=["doc_id", "label", "x"])

    rows = labelled_sample(docs, labels, label, limit).mapInArrow(
        process, "doc_id long, label double, x array<double>").orderBy("doc_id").collect()
    x = np.array([r["x"] for r in rows]).reshape(len(rows), len(FEATURES))
    return fit_additive_model(x, np.array([r["label"] for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, to every row.

    Null texts count as empty; an empty text gets the score of its all-zero
    features.  An input column named ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*[c for c in docs.columns if c != "score"])

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features([t or "" for t in batch.column(text_column).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(x))],
                                             names=[*batch.schema.names, "score"])

    return kept.mapInArrow(process, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; labels of the held-out quarter are never used."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    model = fit_quality_model(docs, spark.read.parquet(table_path(root, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
