"""Pack tokenised documents into fixed-length training sequences.

Documents become pieces of at most one sequence; pieces are then placed by
vector best-fit: a sequence has three capacities (tokens, documents, attention
cost) and a piece goes to the open sequence whose remaining capacities fit it
best while none is exceeded.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Pieces packed together in one task.  Best-fit on this many pieces leaves
# less than one sequence in a thousand to gain.
GROUP_PIECES = 8192

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

# How a byte-level BPE vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_level_encoding(rank_file: str, special_tokens: dict[str, int]):
    """Tokeniser of a vocabulary given as lines of base64 bytes and rank."""
    import tiktoken
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)


def document_pieces(docs: DataFrame, rank_file: str, max_tokens: int = SEQUENCE_TOKENS,
                    end_id: int = END_OF_DOCUMENT, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and cut what is longer than a sequence.

    Every document is its ids followed by ``end_id`` (a null or empty text is
    that id alone).  A longer document is cut into pieces of ``max_tokens``
    from its end, so only its first piece can be shorter.  ``rank_file`` is the
    content of a vocabulary file; a text's ``special_tokens`` get the ids given.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast((rank_file, special_tokens or {}))

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(*model.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.array(encoding.encode(text or "", allowed_special="all") + [end_id], dtype="<u4").tobytes()
                    total = len(ids) // 4
                    cuts = [0, *range(total % max_tokens or max_tokens, total + 1, max_tokens)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                ids, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(process, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: int,
             rule: str = "norm", weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
             ) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first; returns each piece's sequence and offset in it.

    A piece of n tokens takes n of ``max_tokens``, 1 of ``max_documents`` and
    n**2 of ``max_attention``.  Open sequences are kept by remaining tokens;
    the latest of each kind is a candidate.  ``norm`` takes the candidate whose
    weighted remainder after placing is smallest, ``dot`` the one whose
    remaining capacities have the largest weighted product with the piece.
    """
    if max_documents < 1 or max_attention < int(lengths.max(initial=0)) ** 2:
        raise ValueError("a capacity is below what a single piece needs")
    capacity = np.array([max_tokens, max_documents, max_attention], dtype=float)
    weight = np.array(weights)
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(max_tokens + 1)]
    # Remaining capacities of the candidate of each kind, as shares; -1: none.
    free = np.full((max_tokens + 1, 3), -1.0)
    left: list[tuple[int, int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        need = np.array([n, 1, n * n]) / capacity
        rest = free[n:] - need
        fits = (rest >= -1e-12).all(axis=1)
        if fits.any():
            if rule == "norm":
                score = np.where(fits, (rest * rest) @ weight, np.inf)
                tokens = n + int(score.argmin())
            else:
                score = np.where(fits, free[n:] @ (weight * need), -np.inf)
                tokens = n + int(score.argmax())
            target = stacks[tokens].pop()
            free[tokens] = np.array(left[stacks[tokens][-1]]) / capacity if stacks[tokens] else -1.0
        else:
            target = len(left)
            left.append((max_tokens, max_documents, max_attention))
        tokens, documents, attention = left[target]
        sequence[i], offset[i] = target, max_tokens - tokens
        left[target] = (tokens - n, documents - 1, attention - n * n)
        if tokens > n:
            stacks[tokens - n].append(target)
            free[tokens - n] = np.array(left[target]) / capacity
    return sequence, offset


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
                max_attention: int | None = None, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    Pieces are dealt evenly into groups of about ``GROUP_PIECES`` and each
    group is packed on its own, so the work spreads over the cluster and no
    group grows with the data.  Without limits given, a sequence may hold any
    number of documents and any attention cost its tokens allow.
    """
    ship_package(pieces.sparkSession)
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    documents = max_documents or max_tokens
    attention = max_attention or max_tokens * max_tokens

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="_group").sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), max_tokens, documents, attention, rule)
        return group.assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, PLACED_SCHEMA))


def special_tokens_of(tokenizer_path: str) -> dict[str, int]:
    """Special tokens of a tokeniser file in JSON, with their ids."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def pack_documents(docs: DataFrame, vocabulary_path: str, max_tokens: int = SEQUENCE_TOKENS,
                   special_tokens: dict[str, int] | None = None, **capacities) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece with its place.

    Documents without an id are packed too (their ``doc_id`` is null), and
    repeated rows are packed as often as they occur.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        pieces = document_pieces(docs, f.read(), max_tokens, special_tokens=special_tokens)
    out = work_dir(spark, "pieces")
    pieces.write.parquet(out)
    return pack_pieces(spark.read.parquet(out), max_tokens, **capacities)


def pack_with_vocabulary(docs: DataFrame, folder: str, name: str = "byte_bpe_50k") -> DataFrame:
    """Pack documents with the vocabulary ``name`` of a folder of tokenisers, special tokens included."""
    path = os.path.join(folder, name)
    return pack_documents(docs, f"{path}.tiktoken", special_tokens=special_tokens_of(f"{path}.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens of the 50k byte-level vocabulary."""
    return pack_with_vocabulary(spark.read.parquet(table_path(root, "documents")), os.environ["TOKENIZER_DIR"])
