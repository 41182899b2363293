"""Find each language's strongest collocations of two and three words.

Phrases grow from their prefixes, best first.  All words and word pairs are
counted once.  The counts of a pair bound the score of every longer phrase that
starts with it, so only pairs whose bound reaches the current score level are
expanded, and only their extensions are counted in another pass over the texts.
If too few phrases survive above the level, it is lowered and the frontier grows;
a language is settled once enough phrases reach the level, ties included.

The frontier travels to the tasks as a bitmap of hashed pairs.  Its size is
fixed; pairs that share a bit only let a few more phrases be counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.hashing import SLICE_BYTES, U64, Words, mix, window_hashes
from estatelake.llm.texts import pieces
from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

# A-Z in lower case; punctuation and line ends separate pieces of text.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))

NO_LANGUAGE = "und"
SCALE = 1_000_000

# Phrases held in a task before their counts are passed on.
HELD_PHRASES = 1 << 17
# Bits of the frontier's bitmap (2 MB), in buckets as Spark's bitmap functions make them.
FRONTIER_BITS = 1 << 24
BUCKET_BITS = 1 << 15
# Pairs above the first score level, as a multiple of the phrases wanted, and
# the factor by which the frontier grows when they were too few.
FIRST_WAVE, WAVE_GROWTH = 2, 8
# Tasks that share the ranking of one language.
RANKING_TASKS = 64


def sentences(text: bytes, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """Words of each piece of text, and how many of them were in the previous result already."""
    rest: list[bytes] = []
    for part in pieces(text.translate(PIECES)):
        for i, sentence in enumerate(part.split(b"\n")):
            if i:
                rest = []
            words = rest + sentence.split()
            if len(words) > len(rest):
                yield len(rest), words
            rest = words[-overlap:]


def phrases(words: list[bytes], known: int, size: int) -> Iterator[bytes]:
    """Phrases of ``size`` words that end after the first ``known`` words."""
    new = words[max(0, known - size + 1):]
    return map(b" ".join, zip(*(new[i:] for i in range(size))))


def summed(docs: DataFrame, count: Callable[[str, Iterator[bytes]], Iterator[bytes]]) -> DataFrame:
    """Occurrences of what ``count`` finds in the texts of a language: lang, phrase, n."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = texts.filter(pc.equal(batch.column("lang"), lang))
                found = count(lang, (t.as_py() for t in own if t.is_valid))
                while some := list(islice(found, HELD_PHRASES)):
                    counts.setdefault(lang, Counter()).update(some)
                    if sum(map(len, counts.values())) > HELD_PHRASES:
                        yield from rows(counts)
                        counts = {}
        yield from rows(counts)

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64())], names=["lang", "phrase", "n"])

    return docs.mapInArrow(process, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"))


def words_and_pairs(docs: DataFrame) -> DataFrame:
    """Occurrences of single words and pairs."""

    def count(lang: str, texts: Iterator[bytes]) -> Iterator[bytes]:
        return chain.from_iterable(chain(words[known:], phrases(words, known, 2))
                                   for text in texts for known, words in sentences(text, 1))

    return summed(docs, count)


def pair_slots(words: Words, lang: str) -> np.ndarray:
    """Bit of the frontier for each word and its successor."""
    return (mix(window_hashes(words.hashes, 2) ^ U64(crc32(lang.encode()))) % U64(FRONTIER_BITS)).astype(np.int64)


def extensions(docs: DataFrame, growing: bytes, contenders: bytes) -> DataFrame:
    """Phrases of three words that start with a growing pair or end with a contender."""
    shared = docs.sparkSession.sparkContext.broadcast((growing, contenders))

    def is_in(frontier: bytes, slots: np.ndarray) -> np.ndarray:
        return (np.frombuffer(frontier, np.uint8)[slots >> 3] >> (slots & 7) & 1).astype(bool)

    def parts(texts: Iterator[bytes]) -> Iterator[bytes]:
        for text in texts:
            rest = b""
            for part in pieces(text.translate(PIECES), SLICE_BYTES):
                part = rest + part
                yield part
                # The last two words can begin a phrase that ends in the next part.
                rest = b" ".join(part[part.rfind(b"\n") + 1:].rsplit(None, 2)[-2:])

    def in_slices(found: Iterator[bytes]) -> Iterator[list[bytes]]:
        held, size = [], 0
        for part in found:
            held.append(part)
            size += len(part)
            if size >= SLICE_BYTES:
                yield held
                held, size = [], 0
        yield held

    def count(lang: str, texts: Iterator[bytes]) -> Iterator[bytes]:
        for held in in_slices(parts(texts)):
            words = Words(held)
            if len(words.starts) < 3:
                continue
            slots = pair_slots(words, lang)
            piece = np.cumsum(np.frombuffer(words.data, np.uint8) == 10)[words.starts]
            at = np.flatnonzero((is_in(shared.value[0], slots[:-1]) | is_in(shared.value[1], slots[1:]))
                                & (piece[:-2] == piece[2:]))
            for start, end in zip(words.starts[at].tolist(), words.ends[at + 2].tolist()):
                yield b" ".join(words.data[start:end].split())

    return summed(docs, count)


def bitmap(pairs: DataFrame) -> bytes:
    """Bitmap of the pairs (lang, phrase), as ``extensions`` reads it."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.column("phrase").filter(pc.equal(batch.column("lang"), lang)).cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(pair_slots(Words(own), lang)[::2] + 1)], names=["slot"])

    buckets = (pairs.select("lang", "phrase").mapInArrow(process, "slot long")
               .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    found = {r.bucket: bytes(r.bits) for r in buckets}
    return b"".join(found.get(i + 1, bytes(BUCKET_BITS // 8)) for i in range(FRONTIER_BITS // BUCKET_BITS))


def ratio(*over: str) -> Column:
    """Exact floor of SCALE * (product of two columns) / (product of two columns)."""
    a, b, c, d = (f"CAST({x} AS DECIMAL(18, 0))" for x in over)
    return F.expr(f"({SCALE} * ({a} * {b})) DIV ({c} * {d})")


def best_of(scored: DataFrame, limit: int) -> DataFrame:
    """The first phrases of each language with their rank; a large language is ranked by many tasks first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_TASKS))
    first = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= limit)
    return first.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= limit)


def score_levels(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language the score that ``wanted`` pairs reach, or 0 if there are fewer: lang, level.

    Scores are whole numbers up to ``SCALE``, so the running count has a bounded length.
    """
    reached = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return (pairs.groupBy("lang", "score").count().withColumn("reached", reached).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("reached") >= wanted, F.col("score"))), F.lit(0)).alias("level")))


def collocations(docs: DataFrame, limit: int = 1000, least_count: int = 5, covered_percent: int = 50) -> DataFrame:
    """The strongest phrases of two and three words per language: lang, rank, phrase, a, l, r, n, score.

    A phrase of at least ``least_count`` occurrences (``a``) is scored at each
    cut as ``floor(1000000 * a * a / (l * r))`` with the occurrences of its two
    parts; its weakest cut counts (of equal ones, the first).  Pairs that stand
    in a longer phrase, itself frequent enough, in ``covered_percent`` or more
    of their occurrences are left out.  Ties are ranked by ``a``, then in byte order.

    Phrases never cross punctuation or line ends.  ``n`` is the number of words
    of the language; rows without one count as ``und``.  Null, empty and blank
    texts have no words.  Repeated rows count each time; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = work_dir(spark, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    is_pair = F.contains("phrase", F.lit(" "))
    counts = stored(words_and_pairs(texts).filter(~is_pair | (F.col("n") >= least_count)), "counts")
    totals = counts.filter(~is_pair).groupBy("lang").agg(F.sum("n").alias("n"))
    counts = counts.filter(F.col("n") >= least_count)
    words = counts.filter(~is_pair)
    pairs = (counts.filter(is_pair).withColumnRenamed("n", "a")
             .withColumns({"first": F.split_part("phrase", F.lit(" "), F.lit(1)),
                           "last": F.split_part("phrase", F.lit(" "), F.lit(2))})
             .join(words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(words.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")), ["lang", "last"]))
    pairs = stored(pairs.select("lang", "phrase", "a", "l", "r", ratio("a", "a", "l", "r").alias("score"),
                                ratio("a", "1", "l", "1").alias("bound")), "pairs")

    results, open_pairs, wave = [], pairs, 0
    while True:
        levels = stored(score_levels(open_pairs, limit * FIRST_WAVE * WAVE_GROWTH ** wave), f"levels-{wave}")
        at_level = open_pairs.join(levels, "lang")
        grown = extensions(texts, bitmap(at_level.filter("bound >= level")), bitmap(at_level.filter("score >= level")))
        grown = grown.filter(F.col("n") >= least_count).select(
            "lang", "phrase", F.col("n").alias("a"),
            F.regexp_extract("phrase", "^[^ ]+ [^ ]+", 0).alias("head"),
            F.regexp_extract("phrase", "[^ ]+ [^ ]+$", 0).alias("tail"))
        triples = stored(
            grown.join(pairs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("head_n"),
                                    F.col("l").alias("first_n")), ["lang", "head"])
            .join(pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("tail_n"),
                               F.col("r").alias("last_n")), ["lang", "tail"]), f"triples-{wave}")
        cuts = F.least(F.struct(ratio("a", "a", "first_n", "tail_n").alias("score"), F.lit(1).alias("k"),
                                F.col("first_n").alias("l"), F.col("tail_n").alias("r")),
                       F.struct(ratio("a", "a", "head_n", "last_n").alias("score"), F.lit(2).alias("k"),
                                F.col("head_n").alias("l"), F.col("last_n").alias("r")))
        scored = triples.select("lang", "phrase", "a", cuts.alias("cut")).select(
            "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        covered = triples.filter(100 * F.col("a") >= covered_percent * F.col("head_n")).select(
            "lang", F.col("head").alias("phrase")).union(
            triples.filter(100 * F.col("a") >= covered_percent * F.col("tail_n")).select("lang", "tail"))
        surviving = (open_pairs.select(scored.columns).join(covered, ["lang", "phrase"], "left_anti")
                     .unionByName(scored).join(levels, "lang").filter("score >= level"))
        best = stored(best_of(surviving, limit), f"best-{wave}")
        settled = stored(best.groupBy("lang", "level").count().filter((F.col("count") >= limit) | (F.col("level") == 0))
                         .select("lang"), f"settled-{wave}")
        results.append(best.join(settled, "lang"))
        finished = settled.union(levels.filter("level = 0").select("lang"))
        open_pairs = stored(open_pairs.join(finished, "lang", "left_anti"), f"open-{wave}")
        wave += 1
        if open_pairs.isEmpty():
            break

    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language with at least ten occurrences."""
    return collocations(spark.read.parquet(table_path(root, "documents")), limit=2000, least_count=10)
