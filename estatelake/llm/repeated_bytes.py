"""Find long byte strings that occur more than once in a corpus, and cut them out.

Texts are first cut into pieces at minimisers: among all short strings inside
a long window the one with the smallest hash is its minimiser, so equal windows
have the same one.  Pieces whose minimiser occurs once cannot repeat and drop
out.  The others meet by minimiser.  Where all pieces of a minimiser are equal,
all of their windows repeat; different ones are compared by their suffixes
through Burrows-Wheeler transforms: shards of pieces are transformed on their
own, and the transforms are merged by refining their interleaving one character
of eight bytes per round.  Suffixes still together after as many rounds as a
window has characters are repeated windows; suffixes are never sorted again
across shards.

A passage that many texts share gives each of them a piece of its own around the
passage's borders, all with one minimiser.  Such large groups are refined by
shuffles instead: blocks of neighbouring windows meet by the bytes their windows
share, and only where those repeat and the rest differs do single windows meet.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.hashing import BASE, BYTE_VALUES, SLICE_BYTES, prefix_sums, slice_hashes, slices
from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

REPEATED_BYTES = 200

# Length of the strings among which minimisers are chosen.
MINIMISER_BYTES = 64

# Bytes of pieces transformed on their own, and merged at once.  A merge holds
# whole groups of one minimiser; groups that may be larger are not merged.
SHARD_BYTES, MERGE_BYTES = 1 << 16, 1 << 18

# Neighbouring windows that first meet others together, in large groups.
BLOCK_WINDOWS = 12

RANGES = "array<struct<start:int,end:int>>"


def minimiser_runs(text: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: its hash and position, first and last window start.

    Takes up to ``2 * SLICE_BYTES`` bytes.
    """
    starts = np.arange(len(text) - MINIMISER_BYTES + 1, dtype=np.uint64)
    ends = starts.astype(np.int64) + MINIMISER_BYTES
    hashes = slice_hashes(prefix_sums(BYTE_VALUES[text], BASE), ends - MINIMISER_BYTES, ends, BASE)
    # Positions fill the low bits, so of equal hashes the leftmost is the smallest.
    low_bits = np.uint64(2 * SLICE_BYTES - 1)
    smallest = hashes & ~low_bits | starts
    covered, span = 1, width - MINIMISER_BYTES + 1
    while covered < span:
        step = min(covered, span - covered)
        smallest = np.minimum(smallest[step:], smallest[:-step])
        covered += step
    at = (smallest & low_bits).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return hashes[at[first]], at[first], first, np.append(first[1:], len(at)) - 1


def as_characters(pieces: list[bytes], step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces as strings of characters of ``step`` bytes, one beginning at every byte.

    Returns a number per position that equal characters share, and the sizes and
    first positions of the pieces.  Sizes are whole characters and leave room for an end mark.
    """
    sizes = np.array([(len(p) // step + 1) * step for p in pieces])
    text = b"".join(p.ljust(size, b"\xff") for p, size in zip(pieces, sizes)) + bytes(8)
    words = np.ndarray(len(text) - 8, "<u8", text, strides=(1,)) & np.uint64((1 << 8 * step) - 1)
    return np.unique(words, return_inverse=True)[1], sizes, np.cumsum(sizes) - sizes


def shard_order(characters: np.ndarray, following: np.ndarray, count: int) -> np.ndarray:
    """Positions of one shard ordered by at least ``count`` characters, reading twice as many each time."""
    rank, reach = characters, 1
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        if reach >= count:
            return order
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        rank = rank * len(rank) + rank[following]
        following = following[following]
        reach *= 2


def merge_transforms(characters: np.ndarray, shard: np.ndarray, start: np.ndarray, windows: np.ndarray,
                     width: int, step: int) -> np.ndarray:
    """Interleave the suffixes of several shards until they are in order as far as a window reaches.

    The transforms of all shards follow one another: per suffix, in the order of
    its shard, the character before it, its shard, where it starts in its piece,
    and how many windows that piece has.  Returns for the suffixes that start
    windows, in the same order, a number that equal windows share.

    Each round puts the character from the transform before every suffix; a
    stable sort by that character alone gives the order by one more.  Windows
    are read from their ends, so a round takes only the suffixes they have reached.
    """
    shard = shard[start < windows]
    row = np.arange(len(shard))
    together = np.zeros(len(shard), dtype=np.int64)
    now = np.empty(len(shard), dtype=np.int64)
    for reached in range(width, 0, -step):
        now[np.argsort(shard, kind="stable")] = characters[(start >= reached) & (start < reached + windows)]
        # With the row number in the low half, any sort is a stable one.
        now <<= 32
        now |= row
        now.sort()
        order = now & 0xFFFFFFFF
        now >>= 32
        shard, previous = shard[order], together[order]
        together[:1] = 0
        np.cumsum((now[1:] != now[:-1]) | (previous[1:] != previous[:-1]), out=together[1:])
    return together[np.argsort(shard, kind="stable")]


def repeated_windows(pieces: list[bytes], copies: list[int], width: int) -> list[np.ndarray]:
    """Start positions, per piece, of the windows that occur more than once in all pieces and copies."""
    step = math.gcd(width, 8)
    characters, sizes, first = as_characters(pieces, step)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    start = np.arange(len(piece)) - first[piece]
    # Pieces are read as rings, so every suffix has a character before it.
    following = first[piece] + (start + step) % sizes[piece]
    preceding = first[piece] + (start - step) % sizes[piece]
    bounds = [0, *first[np.flatnonzero(np.diff(first // SHARD_BYTES)) + 1], len(piece)]
    order = np.concatenate([low + shard_order(characters[low:high], following[low:high] - low, width // step)
                            for low, high in zip(bounds, bounds[1:])])
    shard = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint16), np.diff(bounds))
    piece, start = piece[order], start[order].astype(np.int32)
    windows = np.array([len(p) - width + 1 for p in pieces], dtype=np.int32)[piece]
    together = merge_transforms(characters[preceding[order]], shard, start, windows, width, step)
    piece, start = piece[start < windows], start[start < windows]
    hit = np.bincount(together, np.array(copies)[piece])[together] > 1
    piece, start = piece[hit], start[hit]
    order = np.lexsort((start, piece))
    return np.split(start[order], np.searchsorted(piece[order], np.arange(1, len(pieces))))


def window_blocks(pieces: list[bytes], minimisers: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring windows, cut at fixed distances from the minimiser of each piece.

    Returns per block its piece, its first window start and a hash of the bytes
    that all windows of a full block share; then the hashes of all windows, and
    where each block begins among them.  Equal windows lie in blocks that share the same bytes.
    """
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    sums = prefix_sums(BYTE_VALUES[np.frombuffer(b"".join(pieces), np.uint8)], BASE)
    at = np.arange(len(sums) - MINIMISER_BYTES)
    owner = np.repeat(np.arange(len(pieces)), sizes)[:len(at)]
    hit = np.flatnonzero(slice_hashes(sums, at, at + MINIMISER_BYTES, BASE) == minimisers[owner])
    minimiser = hit[np.unique(owner[hit], return_index=True)[1]]
    windows = sizes - width + 1
    piece = np.repeat(np.arange(len(pieces)), windows)
    start = np.arange(len(piece)) + (begin - np.cumsum(windows) + windows)[piece]
    block = (minimiser[piece] - start) // BLOCK_WINDOWS
    first = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (block[1:] != block[:-1])]))
    shared = minimiser[piece[first]] - block[first] * BLOCK_WINDOWS
    return (piece[first], start[first] - begin[piece[first]],
            slice_hashes(sums, shared, shared + width - BLOCK_WINDOWS + 1, BASE),
            slice_hashes(sums, start, start + width, BASE), first)


def covered_ranges(starts: np.ndarray, width: int) -> list[dict]:
    """Maximal byte ranges covered by windows at sorted starts."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > width)
    return [{"start": int(a), "end": int(b) + width}
            for a, b in zip(starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)])]


def repeated_ranges(docs: DataFrame, width: int = REPEATED_BYTES) -> DataFrame:
    """Byte ranges of each document covered by strings of ``width`` bytes that occur elsewhere too.

    Takes ``doc_id`` and ``text``; returns ``doc_id`` and ``removed``, ranges
    that may overlap, for affected documents only.  All occurrences count, also
    within one document, and none is spared.  Rows without id or text are left
    out; rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = work_dir(spark, "repeated-bytes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    # Of exact copies, one stands for all in the comparison.
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna().filter(F.octet_length("text") >= width)
    digests = texts.select("doc_id", F.md5("text").alias("digest"))
    groups = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1"), "groups")
    copies = stored(digests.join(groups, "digest").select("doc_id", "first").distinct(), "copies")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").cast(pa.binary()).to_pylist()):
                for begin in range(0, len(text) - width + 1, SLICE_BYTES):
                    part = np.frombuffer(text, np.uint8)[begin:begin + SLICE_BYTES + width - 1]
                    low, _, first, last = minimiser_runs(part, width)
                    found.append((low.view(np.int64), np.full(len(low), doc_id),
                                  (first + begin).astype(np.int32), (last + begin).astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["h", "doc_id", "first", "last"])

    every = stored(texts.mapInArrow(runs, "h long, doc_id long, first int, last int"), "runs")
    shared = stored(every.groupBy("h").count().filter("count > 1").select("h"), "shared")
    near = (every.join(shared, "h", "left_semi").join(copies.filter("doc_id > first").select("doc_id"), "doc_id", "left_anti")
            .groupBy("doc_id").agg(F.collect_list(F.struct("h", "first", "last")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["h"], doc_id, r["first"], text[r["first"]:r["last"] + width])
                    for doc_id, text, own in zip(batch.column("doc_id").to_pylist(),
                                                 batch.column("text").cast(pa.binary()).to_pylist(),
                                                 batch.column("runs").to_pylist()) for r in own]
            if rows:
                h, ids, first, piece = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h, pa.int64()), pa.array(ids, pa.int64()), pa.array(first, pa.int32()),
                     pa.array(piece, pa.binary()), pa.array([hashlib.md5(p).digest() for p in piece])],
                    names=["h", "doc_id", "first", "piece", "digest"])

    pieces = stored(texts.join(near, "doc_id").mapInArrow(
        cut, "h long, doc_id long, first int, piece binary, digest binary"), "pieces")
    # Pieces are shorter than two windows, so all other groups fit into a merge.
    large = stored(pieces.groupBy("h").count().filter(F.col("count") > MERGE_BYTES // (2 * width)).select("h"), "large")

    def distinct(kind: str) -> DataFrame:
        return (pieces.join(large, "h", kind).groupBy("h", "digest")
                .agg(F.first("piece").alias("piece"), F.count("*").alias("n")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(rows: list[dict], ranges: list[list[dict]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r["h"] for r in rows], pa.int64()), pa.array([r["digest"] for r in rows], pa.binary()),
                 pa.array(ranges, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["h", "digest", "ranges"])

        def merged(rows: list[dict]) -> pa.RecordBatch:
            found = repeated_windows([r["piece"] for r in rows], [r["n"] for r in rows], width)
            return results(rows, [covered_ranges(f, width) for f in found])

        rows, size = [], 0
        pieces = (r for batch in batches for r in batch.to_pylist())
        for _, group in itertools.groupby(pieces, key=lambda r: r["h"]):
            group = list(group)
            if len(group) == 1:
                if group[0]["n"] > 1:
                    yield results(group, [[{"start": 0, "end": len(group[0]["piece"])}]])
                continue
            rows += group
            size += sum(len(r["piece"]) for r in group)
            if size > MERGE_BYTES:
                yield merged(rows)
                rows, size = [], 0
        if rows:
            yield merged(rows)

    # A given number of tasks: comparing takes far longer than its bytes suggest.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged_groups = distinct("left_anti").repartition(tasks, "h").sortWithinPartitions("h").mapInArrow(
        compare, f"h long, digest binary, ranges {RANGES}").filter(F.size("ranges") > 0)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("piece").to_pylist()
            for low, high in slices(texts):
                rows = batch.slice(low, high - low)
                piece, first, shared, windows, begin = window_blocks(
                    texts[low:high], rows.column("h").to_numpy().view(np.uint64), width)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(piece)) for c in ("h", "digest", "n")),
                     pa.array(first.astype(np.int32)), pa.array(shared.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(begin, len(windows)).astype(np.int32)),
                                              pa.array(windows.view(np.int64)))],
                    names=["h", "digest", "n", "first", "shared", "windows"])

    refined = stored(distinct("left_semi").mapInArrow(
        blocks, "h long, digest binary, n long, first int, shared long, windows array<long>")
        .withColumn("content", F.xxhash64("windows")), "blocks")
    # Equal blocks repeat as a whole.  Of each kind, one meets those that only share some bytes, window by window.
    key = ["h", "shared", "content"]
    kinds = stored(refined.groupBy(key).agg(F.sum("n").alias("n"), *[
        F.first(c).alias(c) for c in ("digest", "first", "windows")]), "kinds")
    mixed = kinds.groupBy("h", "shared").count().filter("count > 1").select("h", "shared")
    single = kinds.join(mixed, ["h", "shared"], "left_semi").select(
        "h", "digest", "n", "first", F.posexplode("windows").alias("k", "window"))
    again = single.groupBy("h", "window").agg(F.sum("n").alias("total")).filter("total > 1").select("h", "window")
    whole = refined.join(kinds.filter("n > 1").select(key), key, "left_semi").select(
        "h", "digest", F.col("first").alias("start"), F.size("windows").alias("count"))
    alone = single.filter("n = 1").join(again, ["h", "window"], "left_semi").select(
        "h", "digest", (F.col("first") + F.col("k")).alias("start"), F.lit(1).alias("count"))
    refined_groups = whole.unionByName(alone).groupBy("h", "digest").agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("count") + (width - 1)).alias("end"))).cast(RANGES).alias("ranges"))
    compared = stored(merged_groups.unionByName(refined_groups), "compared")
    found = (pieces.select("h", "digest", "doc_id", "first").join(compared, ["h", "digest"])
             .select("doc_id", F.explode("ranges").alias("r"), "first")
             .groupBy("doc_id").agg(F.collect_list(F.struct(
                 (F.col("r.start") + F.col("first")).alias("start"),
                 (F.col("r.end") + F.col("first")).alias("end"))).alias("removed")))
    everything = F.array(F.struct(F.lit(0).alias("start"), F.lit(2 ** 31 - 1).alias("end"))).cast(RANGES)
    return (found.join(copies, "doc_id", "left_anti").select("doc_id", F.col("removed").cast(RANGES))
            .unionByName(copies.select("doc_id").distinct().select("doc_id", everything.alias("removed"))))


def kept_bytes(text: bytes, removed: list[dict] | None) -> tuple[bytes, int]:
    """Bytes outside the removed ranges, and the number of maximal removed runs."""
    kept, at, spans = [], 0, 0
    for r in sorted(removed or [], key=lambda r: r["start"]):
        if r["start"] > at or not spans:
            kept.append(text[at:r["start"]])
            spans += 1
        at = max(at, min(r["end"], len(text)))
    return b"".join(kept) + text[at:], spans


def byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, removed in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                     batch.column("removed").to_pylist()):
                kept, spans = kept_bytes(text or b"", removed)
                rows.append((len(text or b""), len(text or b"") - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c) for c in zip(*rows)]], names=schema.names)

    return docs.join(repeated_ranges(docs), "doc_id", "left").mapInArrow(process, schema)
