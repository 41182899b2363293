"""Find benchmark questions and answers inside documents.

An item is found where a window of consecutive normalised words occurs.  Parts of
all items form one Aho-Corasick automaton over words, so each document is scanned
once however many items there are.  Hits are mapped back to character positions
of the original text.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.session import ship_package
from estatelake.sources.tables import table_path

WINDOW_WORDS = 13

# The automaton is sent to every executor, so the benchmark has a size limit.
MAX_BENCHMARK_BYTES = 64 << 20

# Words are runs of letters and digits; every byte outside ASCII belongs to a word.
NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

RESULT = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
          "items array<string>, hit_spans array<struct<start:long,end:long>>")


def normalised_words(text: str) -> list[bytes]:
    """Lower-case (A-Z) words of a text, as UTF-8."""
    return text.encode("utf-8", "replace").translate(NORMALISED).split()


class ItemIndex:
    """One automaton over all benchmark items, with two characters for each word.

    Of an item of at least ``width`` words, every second block of half a window
    is a pattern, because any window contains such a block whole; from there a
    match is extended to both sides.  So the automaton has a node per word of
    the benchmark, not per letter of every window.  Shorter items are patterns
    as a whole.  Characters of a pair come from separate ranges, so a pattern
    can only match at whole words.
    """

    UNKNOWN = "\x01\x02"

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.width, block = width, (width + 1) // 2
        self.symbols: dict[bytes, str] = {}
        ids: dict[str, set[str]] = {}
        for item_id, text in items:
            line = "".join([self.symbol(w) for w in normalised_words(text)])
            if line:
                ids.setdefault(line, set()).add(item_id)
        # Items with the same words count as one line with several ids.
        self.lines, self.ids = list(ids), list(ids.values())
        places: dict[str, list[tuple[int, int]]] = {}
        for number, line in enumerate(self.lines):
            n = len(line) // 2
            if n < width:
                places.setdefault(line, []).append((number, -1))
            for at in range(0, n - block + 1 if n >= width else 0, block):
                places.setdefault(line[2 * at:2 * (at + block)], []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for pattern, found in places.items():
            self.automaton.add_word(pattern, (len(pattern) // 2, found))
        self.automaton.make_automaton()

    def symbol(self, word: bytes) -> str:
        number = len(self.symbols)
        return self.symbols.setdefault(word, chr(0x100 + (number >> 15)) + chr(0x10000 + (number & 0x7FFF)))

    def scan(self, text: str) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them are hit, and the items found."""
        words = normalised_words(text)
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        items: set[str] = set()
        if words and len(self.automaton):
            line = "".join([self.symbols.get(w, self.UNKNOWN) for w in words])
            # How far the text is known to follow an item from a given shift.
            followed: dict[tuple[int, int], int] = {}
            for last, (size, places) in self.automaton.iter(line):
                end = (last + 1) // 2
                for number, at in places:
                    start, after = end - size, end
                    if at >= 0:
                        shift = start - at
                        if followed.get((number, shift), 0) >= end:
                            continue
                        start, after = self.extended(line, self.lines[number], start, end, shift)
                        followed[number, shift] = after
                        if after - start < self.width:
                            continue
                    hit[start] += 1
                    hit[after] -= 1
                    items |= self.ids[number]
        return len(words), np.cumsum(hit[:-1]) > 0, items

    @staticmethod
    def extended(line: str, item: str, start: int, end: int, shift: int) -> tuple[int, int]:
        """The longest run of equal words around a match; ``shift`` is the item's first word in the text."""
        low, high = max(0, shift), min(len(line) // 2, shift + len(item) // 2)
        while start > low and line[2 * start - 2:2 * start] == item[2 * (start - shift) - 2:2 * (start - shift)]:
            start -= 1
        while end < high and line[2 * end:2 * end + 2] == item[2 * (end - shift):2 * (end - shift) + 2]:
            end += 1
        return start, end


# The index of the benchmark a Python worker used last; its tasks share it.
_LAST_INDEX: list[tuple[str, ItemIndex]] = []


def shared_index(key: str, items: list[tuple[str, str]], width: int) -> ItemIndex:
    if not _LAST_INDEX or _LAST_INDEX[0][0] != key:
        _LAST_INDEX.clear()
        _LAST_INDEX.append((key, ItemIndex(items, width)))
    return _LAST_INDEX[0][1]


def hit_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges of the original text covered by runs of hit words."""
    if not hit.any():
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       min_hit_percent: int = 5, text_column: str = "text") -> DataFrame:
    """Add what each document shares with the benchmark to its row.

    A document word is hit when it lies in any occurrence of an item's window;
    an item shorter than ``width`` words is one window.  A document is
    contaminated when at least ``min_hit_percent`` of its words are hit.
    ``items`` lists the items found, ``hit_spans`` where in the text they are,
    and ``items_sha256`` digests their sorted, comma-joined ids.  Null and
    empty texts have no words and no hits; items without an id or without
    words are ignored; rows of one item id count as one item.  Input columns
    named like a result are replaced.  A benchmark above
    ``MAX_BENCHMARK_BYTES`` is an error, because every executor holds it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts hold {size} bytes; the limit is {MAX_BENCHMARK_BYTES}")
    shared = spark.sparkContext.broadcast([(r["id"], r["text"]) for r in items.collect()])
    key = uuid.uuid4().hex

    results = T.StructType.fromDDL(RESULT)
    added = results.names
    kept = docs.select(*[c for c in docs.columns if c == text_column or c not in added])
    arrow_types = {
        "items": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared_index(key, shared.value, width)
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in added}
            for text in batch.column(text_column).to_pylist():
                n_words, hit, found = index.scan(text or "")
                n_hit = int(hit.sum())
                ids = sorted(found)
                values = (n_words, n_hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                          n_hit > 0 and 100 * n_hit >= min_hit_percent * n_words, ids,
                          hit_spans(text or "", hit))
                for name, value in zip(added, values):
                    rows[name].append(value)
            columns = list(batch.columns) + [pa.array(rows[n], type=arrow_types.get(n)) for n in added]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names + added)

    return kept.mapInArrow(process, T.StructType(kept.schema.fields + results.fields))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination figures of every document against the whole benchmark."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
