"""Remove long word passages that an earlier document already has.

Comparing every window of every document would shuffle the corpus many times
over, so only anchors are compared first: short windows that start at the
positions of a difference cover.  For any two positions, a cover has an offset
that moves both onto it, so two equal long windows always share an anchor
that is aligned in both.  Only around shared anchors are full windows hashed
and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.hashing import Words, slices, window_hashes
from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

# Words of a passage that counts as repeated.
PASSAGE_WORDS = 50

# Difference covers: every residue modulo the period is a difference of two members.
COVERS = {
    3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52), 73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

REMOVED = "array<struct<start:int,end:int>>"


def cover_for(width: int) -> tuple[np.ndarray, int]:
    """The longest cover period that leaves anchors of at least two fifths of ``width`` words."""
    period = max((p for p in COVERS if width - p + 1 >= max(2, 2 * width // 5)), default=None)
    if period is None:
        return np.ones(1, dtype=bool), width
    member = np.zeros(period, dtype=bool)
    member[list(COVERS[period])] = True
    return member, width - period + 1


def _positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number of each word, and its position in that text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return text, np.arange(len(text)) - words.bounds[:-1][text]


def _rows(ids: np.ndarray, hashes: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(positions.astype(np.int32))],
        names=["h", "doc_id", "pos"])


def anchors(docs: DataFrame, width: int) -> DataFrame:
    """Hashes of the anchor windows of ``doc_id``, ``text``: h, doc_id, pos (in words)."""
    member, size = cover_for(width)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for a, b in slices(texts):
                words = Words(texts[a:b])
                text, at = _positions(words)
                hashes = window_hashes(words.hashes, size)
                n = len(hashes)
                # A text with fewer words than a whole passage has none to compare.
                long_enough = np.diff(words.bounds)[text[:n]] >= width
                own = np.flatnonzero((text[:n] == text[size - 1:]) & member[at[:n] % len(member)] & long_enough)
                if len(own):
                    yield _rows(ids[a:b][text[own]], hashes[own], at[own])

    return docs.mapInArrow(process, "h long, doc_id long, pos int")


def windows_around(docs: DataFrame, width: int) -> DataFrame:
    """Hashes of the full windows that contain one of the anchor positions ``near`` of a document."""
    _, size = cover_for(width)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            near = batch.column("near")
            for a, b in slices(texts):
                words = Words(texts[a:b])
                text, at = _positions(words)
                hashes = window_hashes(words.hashes, width)
                n = len(hashes)
                change = np.zeros(len(text) + 1, dtype=np.int64)
                for k in range(a, b):
                    shared = near[k].values.to_numpy() + words.bounds[k - a]
                    np.add.at(change, np.maximum(shared + size - width, words.bounds[k - a]), 1)
                    np.add.at(change, shared + 1, -1)
                own = np.flatnonzero((np.cumsum(change)[:n] > 0) & (text[:n] == text[width - 1:]))
                if len(own):
                    yield _rows(ids[a:b][text[own]], hashes[own], at[own])

    return docs.mapInArrow(process, "h long, doc_id long, pos int")


def repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Word ranges of each document that lie in a window an earlier document has.

    Earlier means a smaller ``doc_id``; windows are ``width`` consecutive words
    (runs of non-blank characters) and are judged on the texts as given.  The
    result has one row per affected document: ``doc_id`` and ``removed``,
    sorted ranges of word positions.  A copy of an earlier document gets one
    range without end, which stands for all its words if it has at least
    ``width``.  Documents without text or id are never affected.  Rows that
    repeat an id count as one document: what is removed from one of them is
    removed from all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = work_dir(spark, "passages")
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A join can split a hot hash over several tasks only if both of its
        # sides are tables or shuffles, not if one is still being aggregated.
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    # Exact copies are settled by their digests, so large groups of them never
    # reach the comparison of windows.
    digests = texts.select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .filter("first < last").select("digest", "first")
    copies = stored(digests.join(stored(first, "groups"), "digest").filter("doc_id > first")
                    .select("doc_id").distinct(), "copies")

    every = anchors(texts, width)
    shared = stored(every.groupBy("h").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .filter("a < b").select("h"), "shared")
    near = (every.join(shared, "h", "left_semi").join(copies, "doc_id", "left_anti")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("near")))
    windows = stored(windows_around(texts.join(near, "doc_id"), width), "windows")

    earliest = stored(windows.groupBy("h").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .filter("first < last").select("h", "first"), "earliest")
    starts = (windows.join(earliest, "h").filter("doc_id > first")
              .groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("starts")))

    @F.pandas_udf(REMOVED)
    def ranges(column):
        def merge(starts: np.ndarray) -> list[dict]:
            gap = np.flatnonzero(np.diff(starts) > width)
            return [{"start": int(a), "end": int(b) + width}
                    for a, b in zip(starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)])]
        return column.map(merge)

    everything = F.array(F.struct(F.lit(0).alias("start"), F.lit(2 ** 31 - 1).alias("end")))
    return starts.select("doc_id", ranges("starts").alias("removed")).unionByName(
        copies.select("doc_id", everything.cast(REMOVED).alias("removed")))


def kept_words(text: bytes, removed: list[dict] | None, width: int) -> tuple[int, list[bytes]]:
    """Number of words of a text, and those outside the removed ranges."""
    words = text.split()
    if not removed or len(words) < width:
        return len(words), words
    kept, at = [], 0
    for r in removed:
        kept += words[at:r["start"]]
        at = r["end"]
    return len(words), kept + words[at:]


def remove_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the passages that earlier ones have; same columns and rows.

    An affected text becomes its remaining words joined by single blanks; all
    other texts stay as they are.
    """
    names = docs.columns
    # Other columns travel in one, so that none can clash with a working column.
    joined = docs.select("doc_id", "text", F.struct(*names).dropFields("doc_id", "text").alias("others")
                         if len(names) > 2 else F.lit(None).cast("string").alias("others")).join(
        repeated_passages(docs.select("doc_id", "text"), width), "doc_id", "left")

    def cleaned(text: str | None, removed: list[dict] | None) -> str | None:
        if text is None or not removed:
            return text
        n, kept = kept_words(text.encode(), removed, width)
        return text if len(kept) == n else b" ".join(kept).decode()

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(cleaned, batch.column("text").to_pylist(), batch.column("removed").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(texts), pa.string()),
                                              batch.column("others")], names=["doc_id", "text", "others"])

    result = joined.mapInArrow(process, joined.drop("removed").schema)
    return result.select([c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in names])


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document: word counts and the digest of its kept words."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    joined = docs.join(repeated_passages(docs), "doc_id", "left")
    schema = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_sha256 string")

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, lost, digest = [], [], []
            for text, removed in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                     batch.column("removed").to_pylist()):
                n, kept = kept_words(text or b"", removed, PASSAGE_WORDS)
                total.append(n)
                lost.append(n - len(kept))
                digest.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(lost, pa.int64()),
                 pa.array(digest, pa.string())], names=schema.names)

    return joined.mapInArrow(process, schema)
