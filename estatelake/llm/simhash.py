"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles.  Two fingerprints that differ in at most ``d`` bits differ in at
most ``d`` of their eight bytes, so at least ``8 - d`` bytes are equal at the
same position.  An inverted index over positional bytes brings such pairs
together: its lists are keyed by the bytes at three positions, which keeps them
short on large corpora.  Inside a list the equal bytes of each pair are tallied,
pairs below the guaranteed number are dropped, and the rest is verified bit by
bit.

Lists of many near copies are searched as a graph, not pair by pair: whatever
is reached leaves the search.  Very long lists are dealt into blocks, and
afterwards only fingerprints outside a list's largest group are compared with
the whole list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from estatelake.llm.components import connected_components
from estatelake.llm.hashing import U64
from estatelake.llm.texts import UPPER_TO_LOWER, pieces
from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

HASH_SEED = 42
LOW_BITS = U64(0x0101010101010101)

# Lists up to this length are compared pair by pair, many lists at once.
SHORT_LIST = 16
# Fingerprints of one list that one task searches together.
BLOCK = 8192


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words, in parts; fewer words count as one run."""
    digest = partial(xxh64_intdigest, seed=HASH_SEED)
    rest, found = [], False
    for piece in pieces(text.translate(UPPER_TO_LOWER)):
        words = rest + piece.split()
        if len(words) >= width:
            runs = map(b" ".join, zip(*(words[i:] for i in range(width))))
            yield np.fromiter(map(digest, runs), dtype=U64, count=len(words) - width + 1)
            found = True
            words = words[len(words) - width + 1:]
        rest = words
    if rest and not found:
        yield np.array([digest(b" ".join(rest))], dtype=U64)


def simhash(text: bytes | None, width: int) -> int:
    """Fingerprint of a text as a signed 64-bit number; 0 without words."""
    ones, n = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text or b"", width):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and fingerprint (signed 64-bit) of every row."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_buffer().to_pybytes() if t.is_valid else None, width)
                      for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(process, "doc_id long, print long")


def differing_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One bit for each byte position in which two fingerprints differ."""
    x = a ^ b
    x = x | (x >> U64(4))
    x |= x >> U64(2)
    x |= x >> U64(1)
    return x & LOW_BITS


def are_near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Count filter on shared positional bytes, then the number of differing bits."""
    near = 8 - np.bitwise_count(differing_bytes(a, b)) >= 8 - bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= bits
    return near


def list_positions(bits: int) -> list[int]:
    """Byte masks of the index's lists: some mask has equal bytes in any two near fingerprints.

    Of the ``8 - bits`` equal bytes up to three form a key; leaving out the last
    positions is safe as long as three equal ones remain.
    """
    shared = 8 - bits
    size = min(shared, 3)
    return [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(8 - shared + size), size)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def graph_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything connected inside one list, each print reached once."""
    rest = prints
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            now, reached = reached[:32], reached[32:]
            near = are_near(*np.broadcast_arrays(now[:, None], rest[None, :]), bits)
            hit = near.any(axis=0)
            if hit.any():
                yield now[near.argmax(axis=0)[hit]], rest[hit]
                reached, rest = np.concatenate([reached, rest[hit]]), rest[~hit]


def links_in_lists(index: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) inside each list and block of the index (pos, key, block, print)."""
    masks = np.array(list_positions(bits), dtype=U64)

    def search(pos: np.ndarray, key: np.ndarray, block: np.ndarray, prints: np.ndarray):
        new = np.flatnonzero((np.diff(pos) != 0) | (np.diff(key) != 0) | (np.diff(block) != 0)) + 1
        starts = np.concatenate([[0], new])
        sizes = np.diff(np.concatenate([starts, [len(prints)]]))
        ends = np.repeat(starts + sizes, sizes)
        at = np.flatnonzero((np.repeat(sizes, sizes) <= SHORT_LIST) & (np.repeat(sizes, sizes) > 1))
        for step in range(1, SHORT_LIST):
            at = at[at + step < ends[at]]
            if not len(at):
                break
            a, b = prints[at], prints[at + step]
            near = are_near(a, b, bits)
            a, b, own = a[near], b[near], masks[pos[at[near]]]
            # A pair shares several lists; it is reported by the first of them,
            # the one with the lowest equal positions.
            equal, first = ~differing_bytes(a, b) & LOW_BITS, np.zeros(len(a), dtype=U64)
            for _ in range(min(8 - bits, 3)):
                lowest = equal & (~equal + U64(1))
                first |= lowest
                equal ^= lowest
            once = first * U64(0xFF) == own
            yield a[once], b[once]
        for k in np.flatnonzero(sizes > SHORT_LIST):
            yield from graph_links(prints[starts[k]:starts[k] + sizes[k]], bits)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("pos", "key", "block", "print")]
                rows = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
                if not len(rows[0]):
                    continue
                # The last list may go on in the next batch.
                same = np.logical_and.reduce([c == c[-1] for c in rows[:3]])
                cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
                held, rows = [c[cut:] for c in rows], [c[:cut] for c in rows]
            else:
                rows = held
            if rows is None or not len(rows[0]):
                continue
            found = list(search(*rows[:3], rows[3].view(U64)))
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (index.select("pos", "key", "block", "print").repartition("pos", "key", "block")
            .sortWithinPartitions("pos", "key", "block")
            .mapInArrow(process, "a long, b long"))


def links_across_blocks(entries: DataFrame, bits: int) -> DataFrame:
    """Links between groups inside lists that were searched in blocks.

    ``entries`` holds pos, key, print and the group (label) each print is in so
    far.  Members of a list's largest group are connected already, so only the
    others are compared with the whole list.  The links name groups, not prints.
    """
    at = ["pos", "key"]
    largest = (entries.groupBy(*at, "label").count().groupBy(*at)
               .agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.sum("count").alias("n"),
                    (F.sum("count") - F.max("count")).alias("outside")).filter("outside > 0")
               .select(*at, "largest", F.ceil(F.col("outside") / BLOCK).cast("int").alias("rows"),
                       F.ceil(F.col("n") / BLOCK).cast("int").alias("cols")))
    entries = entries.join(largest, at)

    def cells(side: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        return side.select(*at, "print", "label", F.pmod(F.xxhash64("print"), F.col(own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
                           F.lit(outside).alias("outside"))

    placed = cells(entries.filter("label <> largest"), "rows", "cols", True).unionByName(
        cells(entries, "cols", "rows", False))

    def compare(table: pa.Table) -> pa.Table:
        prints, labels, outside = (table.column(c).to_numpy() for c in ("print", "label", "outside"))
        outside = outside.astype(bool)
        others, other_labels = prints[~outside].view(U64), labels[~outside]
        found = [np.zeros((0, 2), dtype=np.int64)]
        for one, label in zip(prints[outside].view(U64), labels[outside]):
            near = are_near(np.full(len(others), one), others, bits) & (other_labels != label)
            reached = np.unique(other_labels[near])
            found.append(np.stack([np.full(len(reached), label), reached], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return placed.groupBy(*at, "rows", "cols").applyInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 5, bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``bits`` bits
    (0 to 7); a group is all that links reach, and its id is its smallest
    ``doc_id``.  Texts without words, null ones included, have fingerprint zero
    and are linked like any other.  Rows without an id are left out; rows that
    repeat an id are returned one by one, each with the group of its own text.
    """
    if not 0 <= bits <= 7:
        raise ValueError("bits must be between 0 and 7")
    spark = docs.sparkSession
    ship_package(spark)
    out = work_dir(spark, "simhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    signed_docs = stored(fingerprints(docs.filter("doc_id IS NOT NULL"), width), "fingerprints")
    distinct = stored(signed_docs.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct")

    keys = F.array(*[F.col("print").bitwiseAND(F.lit(signed(m))) for m in list_positions(bits)])
    index = distinct.select("print", F.posexplode(keys).alias("pos", "key"))
    long_lists = stored(index.groupBy("pos", "key").count().filter(F.col("count") > BLOCK)
                        .select("pos", "key", F.ceil(F.col("count") / BLOCK).alias("blocks")), "long-lists")
    blocks = F.coalesce(F.pmod(F.xxhash64("print"), F.col("blocks")), F.lit(0)).cast("int").alias("block")
    links = stored(links_in_lists(index.join(long_lists, ["pos", "key"], "left")
                                  .select("pos", "key", "print", blocks), bits), "links")
    groups = connected_components(links).withColumnsRenamed({"id": "print", "component": "label"})

    if not long_lists.isEmpty():
        entries = stored(index.join(long_lists, ["pos", "key"]).join(groups, "print", "left")
                         .select("pos", "key", "print", F.coalesce("label", "print").alias("label")), "entries")
        more = connected_components(stored(links_across_blocks(entries, bits), "more-links"))
        groups = (distinct.select("print").join(groups, "print", "left")
                  .select("print", F.coalesce("label", "print").alias("id")).join(more, "id", "left")
                  .select("print", F.coalesce("component", "id").alias("label")))

    labelled = stored(distinct.join(groups, "print", "left")
                      .select("print", "first", F.coalesce("label", "print").alias("label")), "labelled")
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return (signed_docs.join(labelled.join(smallest, "label").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of all documents: shingles of four words, at most four differing bits."""
    return simhash_groups(spark.read.parquet(table_path(root, "documents")), width=4, bits=4)
