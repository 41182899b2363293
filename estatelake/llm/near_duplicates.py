"""Group documents that are nearly the same.

Documents are sets of word shingles.  MinHash samples, cut into bands, bring
similar sets together in buckets; the samples are also folded into an odd
sketch, a bitmap of parities, and the number of bits in which two sketches
differ tells high similarities precisely enough to spare most comparisons of
full sets.  Every link is confirmed on the full sets.

Large groups of copies never become pairs.  First each document is compared
with one pivot only, and the links found are joined to components; then the
buckets that still hold several components are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.components import connected_components
from estatelake.llm.hashing import U64, Words, mix, slices, window_hashes
from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

# 32 bands of 6 samples miss one in 17,000 pairs at a similarity of 0.8, and fewer above.
BANDS, ROWS = 32, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024

# Full sets are compared when the sketches' estimate is at most this far below
# the threshold, which is over four standard deviations of the estimate.
SKETCH_MARGIN = 0.15

# Documents on either side of one block of comparisons.
BLOCK = 512

_RANDOM = mix(np.arange(1, 2 * SAMPLES + 1, dtype=U64))
FACTORS = (_RANDOM[:SAMPLES] >> U64(32)).astype(np.uint32) | np.uint32(1)
OFFSETS = (_RANDOM[SAMPLES:] >> U64(32)).astype(np.uint32)

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of non-blank characters with A-Z in lower case.  A text with
    fewer than ``size`` words has all of them as its one shingle; without
    words its set is empty.
    """
    data = [(t or b"").translate(UPPER_TO_LOWER) for t in texts]
    for a, b in slices(data):
        words = Words(data[a:b])
        hashes = window_hashes(words.hashes, size)
        for k in range(b - a):
            lo, hi = int(words.bounds[k]), int(words.bounds[k + 1])
            if hi - lo >= size:
                yield np.unique(hashes[lo:hi - size + 1])
            elif hi > lo:
                yield window_hashes(words.hashes[lo:hi], hi - lo)
            else:
                yield hashes[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of ``SAMPLES`` hash functions over a set."""
    low = np.full(SAMPLES, np.iinfo(np.uint32).max, dtype=np.uint32)
    values = (shingles >> U64(32)).astype(np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(low, (values[i:i + 512] * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1), out=low)
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=U64)
    for row in samples.reshape(BANDS, ROWS).T.astype(U64):
        keys = mix(keys ^ row)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap: every sample flips the bit it hashes to."""
    at = mix(samples.astype(U64) + (np.arange(SAMPLES, dtype=U64) << U64(32))) % U64(SKETCH_BITS)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1).view(U64)


def sketch_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from the number of differing bits (last axis: words of the sketch)."""
    differing = np.bitwise_count(a ^ b).sum(axis=-1).astype(float)
    unequal = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9))
    return 1 - unequal / (2 * SAMPLES)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document with words: id, set size, a 128-bit digest of the set, and its band keys."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), size):
                keys = band_keys(min_hashes(s)) if len(s) else np.zeros(0, np.int64)
                rows.append((len(s), int(mix(s).sum().view(np.int64)), int(mix(~s).sum().view(np.int64)), keys))
            n, d1, d2, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(d1, pa.int64()),
                 pa.array(d2, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n", "d1", "d2", "bands"])

    return docs.mapInArrow(process, "doc_id long, n long, d1 long, d2 long, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Shingle sets of documents: id, n, items (64-bit hashes), odd sketch and band keys."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), size):
                samples = min_hashes(s)
                rows.append((len(s), s.tobytes(),
                             odd_sketch(samples).tobytes(), band_keys(samples).tobytes()))
            n, items, sketch, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(items, pa.binary()),
                 pa.array(sketch, pa.binary()), pa.array(bands, pa.binary())],
                names=["id", "n", "items", "sketch", "bands"])

    return docs.mapInArrow(process, "id long, n long, items binary, sketch binary, bands binary")


def confirmed_links(members: DataFrame, candidates: DataFrame, sets: DataFrame, percent: int, out: str,
                    groups_are_buckets: bool = False) -> DataFrame:
    """Links between the members and the candidates of each group (both: grp, id, label).

    Only documents with different labels are compared.  Both sides are dealt
    into blocks, and every pair of blocks is one cell of comparisons, so a
    large group spreads over many tasks and each set is copied once per
    opposite block, not once per pair.  Of several links between a candidate
    and one block, one is returned for each label, which is all that
    components need.  If the groups are buckets, two documents are compared
    only in the first of the buckets they share.  The sizes of the groups are
    written to ``out`` first, so that Spark can split the join on a large group.
    """
    (members.groupBy("grp").agg((F.ceil(F.count("*") / BLOCK)).cast("int").alias("rows"))
             .join(candidates.groupBy("grp").agg((F.ceil(F.count("*") / BLOCK)).cast("int").alias("cols")), "grp")
     .write.parquet(out))
    sizes = members.sparkSession.read.parquet(out)

    def cells(side: DataFrame, own: str, other: str, is_member: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return side.join(sizes, "grp").select(
            "grp", "id", "label", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            F.lit(is_member).alias("member")).select("grp", "rows", "cols", "member", "id", "label")

    placed = cells(members, "rows", "cols", True).unionByName(cells(candidates, "cols", "rows", False))
    least = percent / 100 - SKETCH_MARGIN

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, known, matrix = None, [], None
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if (r["grp"], r["rows"], r["cols"]) != cell:
                    cell, known, matrix = (r["grp"], r["rows"], r["cols"]), [], None
                own = (r["id"], r["n"], np.frombuffer(r["items"], U64), np.frombuffer(r["sketch"], U64),
                       r["label"], np.frombuffer(r["bands"], np.int64))
                if r["member"]:
                    known.append(own)
                    continue
                if not known:
                    continue
                if matrix is None:
                    matrix = np.stack([k[3] for k in known])
                    labels = np.array([k[4] for k in known])
                    bands = np.stack([k[5] for k in known])
                open_to = labels != own[4]
                if groups_are_buckets:
                    open_to &= own[5][(bands == own[5]).argmax(axis=1)] == r["grp"]
                if not open_to.any():
                    continue
                likely = np.where(open_to, sketch_similarity(matrix, own[3]), -1.0)
                linked = set()
                for i in np.argsort(-likely)[:int((likely >= least).sum())]:
                    other = known[i]
                    if other[4] in linked:
                        continue
                    small, large = sorted((own[2], other[2]), key=len)
                    at = np.searchsorted(large, small)
                    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                    if 100 * common >= percent * (own[1] + other[1] - common):
                        found.append((own[0], other[0]))
                        linked.add(other[4])
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (placed.join(sets, "id").repartition("grp", "rows", "cols")
            .sortWithinPartitions("grp", "rows", "cols", F.desc("member"), "id")
            .mapInArrow(process, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id.

    Documents are linked when the shared part of their shingle sets is at least
    ``percent`` of the union; a group is all that links reach, and its id is
    its smallest ``doc_id``.  Null, empty and blank texts have no shingles and
    are linked with nothing.  Rows without an id are left out; rows that repeat
    an id are one document, linked with whatever any of them is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    signed = stored(signatures(texts, size), "signatures")

    # Equal sets are one class; only its smallest document is compared further.
    classes = stored(signed.filter("n > 0").groupBy("d1", "d2").agg(
        F.min("doc_id").alias("rep"), F.max("doc_id").alias("last")).filter("rep < last"), "classes")
    copies = (signed.filter("n > 0").select("doc_id", "d1", "d2")
              .join(classes, ["d1", "d2"]).filter("doc_id > rep")
              .select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    copies = stored(copies, "copies")

    buckets = signed.filter("n > 0").join(copies, signed["doc_id"] == copies["a"], "left_anti") \
        .select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))
    pivots = stored(buckets.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
                    .filter("pivot < last").select("key", "pivot"), "pivots")
    shared = stored(buckets.join(pivots, "key"), "buckets")
    sets = stored(full_sets(texts.join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id"), size),
                  "sets")

    # The pivot that shares most buckets with a document is the most similar one.
    closest = (shared.filter("id <> pivot").groupBy("id", "pivot").count()
               .groupBy("id").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("grp")))
    closest = stored(closest.select("grp", "id", F.col("id").alias("label")), "closest")
    heads = closest.select("grp").distinct().select("grp", F.col("grp").alias("id"), F.col("grp").alias("label"))
    links = stored(confirmed_links(heads, closest, sets, percent, f"{out}/sizes"), "links")

    # In buckets that still hold several components, the documents outside the
    # largest one are compared with all; those inside it are connected already.
    labels = connected_components(links)
    labelled = stored(shared.join(labels, "id", "left").select(
        F.col("key").alias("grp"), "id", F.coalesce("component", "id").alias("label")), "labels")
    mixed = stored(labelled.groupBy("grp", "label").count().groupBy("grp")
                   .agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count("*").alias("labels"))
                   .filter("labels > 1").select("grp", "largest"), "mixed")
    rest = stored(labelled.join(mixed, "grp"), "rest")
    outside = rest.filter("label <> largest").select("grp", "id", "label")
    more = stored(confirmed_links(outside, rest.select("grp", "id", "label"), sets, percent, f"{out}/mixed-sizes",
                                  groups_are_buckets=True), "more-links")

    groups = connected_components(links.union(more).union(copies))
    return (signed.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
            .join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    docs = spark.read.parquet(table_path(root, "documents"))
    groups = near_duplicate_groups(docs, size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
