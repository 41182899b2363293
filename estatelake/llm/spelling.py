"""Group the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  Near words are found through an index of grams of variable length:
a dictionary counts the grams of the vocabulary, and a gram that many words
contain is extended until it is rare, or as long as half a word.  Whether a gram
is extended depends on its own letters only, so an edit leaves every gram that
it does not touch as it was, and it touches at most one of two grams that do not
overlap.  A word therefore has to merge only two lists of the index, the two
shortest of grams that do not overlap, to meet all its near words.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.texts import pieces
from estatelake.session import ship_package, work_dir

# Everything but Latin letters becomes a blank and A-Z becomes a-z; in Latin-1 a letter is one byte.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

LONGEST_GRAM = 8
# Grams that occur more often in the vocabulary are extended.
COMMON = 16
# The dictionary counts grams by hash in this many slots, so its size is fixed;
# grams that share a slot are taken for more frequent, and so longer, than needed.
SLOTS = 1 << 20
# Words held in a task before their counts are passed on.
HELD_WORDS = 1 << 18


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word (run of Latin letters, A-Z in lower case): word, n."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in chain(batches, [None]):
            for text in batch.column("text") if batch is not None else ():
                letters = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS)
                for piece in pieces(letters):
                    counts.update(piece.split())
                    if len(counts) > HELD_WORDS:
                        yield rows(counts)
                        counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(process, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame, shortest: int) -> bytes:
    """Occurrences per slot of all grams of the vocabulary, 0 where not common (unsigned 32-bit)."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for word in batch.column("word").to_pylist():
                w = word.encode("latin-1")
                slots = [crc32(w[p:p + q]) % SLOTS for q in range(shortest, LONGEST_GRAM)
                         for p in range(len(w) - q + 1)]
                np.add.at(counts, slots, 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    common = (words.select("word").mapInArrow(process, "slot long, n long").groupBy("slot")
              .agg(F.sum("n").alias("n")).filter(F.col("n") > COMMON).toArrow())
    table = np.zeros(SLOTS, dtype=np.uint32)
    table[common.column("slot").to_numpy()] = np.minimum(common.column("n").to_numpy(), 2**32 - 1)
    return table.tobytes()


def gram_lengths(word: bytes, common: array, shortest: int) -> list[int]:
    """Length of the gram at each start of a word; the word's end counts as one more letter."""
    text, lengths = word + b"$", []
    for p in range(len(word) - shortest + 1):
        q = shortest
        while q < LONGEST_GRAM and p + q < len(text) and common[crc32(text[p:p + q]) % SLOTS]:
            q += 1
        lengths.append(q)
    return lengths


def separate_grams(grams: list[bytes], common: array) -> tuple[int, int]:
    """Starts of the two grams that do not overlap and whose lists are shortest together."""
    sizes = [common[crc32(g) % SLOTS] or COMMON for g in grams]
    best_after = list(range(len(grams)))
    for p in range(len(grams) - 2, -1, -1):
        if sizes[best_after[p + 1]] < sizes[p]:
            best_after[p] = best_after[p + 1]
    firsts = [p for p in range(len(grams)) if p + len(grams[p]) < len(grams)]
    first = min(firsts, key=lambda p: sizes[p] + sizes[best_after[p + len(grams[p])]])
    return first, best_after[first + len(grams[first])]


def list_key(gram: bytes, start: int, shorter: int, extra: int) -> int:
    """Key of an index list: gram, its start, the shorter word's length and the letters the listed words have more."""
    return crc32(gram) | (start & 0x7FFF) << 32 | (2 * shorter + extra & 0x7FFF) << 47


def near_words(words: DataFrame, shortest_word: int) -> DataFrame:
    """Every word with every word one edit away: word, near.

    Words are compared with words of their own length and with words one letter
    longer; grams of at most half the shorter word leave two that do not overlap.
    """
    shortest = min(3, shortest_word // 2)
    shared = words.sparkSession.sparkContext.broadcast(gram_dictionary(words, shortest))

    def listed(word: bytes, common: array) -> Iterator[int]:
        lengths = gram_lengths(word, common, shortest)
        for extra in (0, 1):
            shorter = len(word) - extra
            if shorter >= shortest_word:
                for p, q in enumerate(lengths):
                    yield list_key((word + b"$")[p:p + min(q, shorter // 2)], p, shorter, extra)

    def merged(word: bytes, common: array) -> Iterator[int]:
        text, n = word + b"$", len(word)
        grams = [text[p:p + min(q, n // 2)] for p, q in enumerate(gram_lengths(word, common, shortest))]
        for p in separate_grams(grams, common):
            yield list_key(grams[p], p, n, 0)
            # In a longer word the gram stands before the added letter or after it.
            yield list_key(grams[p], p, n, 1)
            yield list_key(grams[p], p + 1, n, 1)

    def keyed(keys) -> DataFrame:
        def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common = array("I", shared.value)
            for batch in batches:
                words, letters, of = [], [], []
                for word in batch.column("word").to_pylist():
                    w = word.encode("latin-1")
                    found = list(keys(w, common))
                    of += found
                    words += [word] * len(found)
                    letters += [sum(1 << b for b in {c & 63 for c in w}) - (1 << 63)] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(of, pa.int64()), pa.array(words, pa.string()),
                                                  pa.array(letters, pa.int64())], names=["key", "word", "letters"])

        return words.select("word").mapInArrow(process, "key long, word string, letters long")

    # One edit changes at most two letters of the set; this spares most comparisons.
    # The index is many times larger than the words file it is made of, by whose size
    # Spark would take it for small enough to send to every executor.
    pairs = keyed(merged).alias("m").join(
        keyed(listed).withColumnsRenamed({"word": "near", "letters": "near_letters"}).hint("merge"), "key").filter(
        (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
        & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(docs: DataFrame, shortest_word: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The accepted form of every word: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with at least ``shortest_word`` (2 or more)
    letters and ``least_count`` occurrences.  A word's form is its most frequent
    near word (of several, the first in code-point order) if that is at least
    ``ratio`` times (2 or more) as frequent, else null; its root is the last form
    reached from it, or the word itself.  ``n_near`` counts its near words.
    Null and empty texts have no words; other columns are not read.
    """
    if shortest_word < 2 or ratio < 2:
        raise ValueError("shortest_word and ratio must be at least 2")
    spark = docs.sparkSession
    ship_package(spark)
    out = work_dir(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        """The rows as written to the work folder; they grow with the vocabulary, so joins shuffle them."""
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}").hint("merge")

    words = stored(word_counts(docs).filter((F.length("word") >= shortest_word) & (F.col("n") >= least_count)),
                   "words")
    near = stored(near_words(words, shortest_word), "near")
    best = near.join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    has_form = F.col("best.near_n") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, F.col("best.near_n")).alias("form_n")), "forms")

    # Every round doubles the steps that a root is ahead of its word.
    roots, step = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")),
            f"roots-{step}")
        step += 1
        if roots.filter("moved").isEmpty():
            break
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
