"""Merkle-tree fingerprints of documents.

A text is a tree: sections (separated by empty lines) hold paragraphs (lines),
and paragraphs hold short phrases whose borders depend only on the words
around them, so an edit changes the phrases it touches and nothing else.  Every
node's hash covers all bytes below it.  Equal roots mean equal texts; where
roots differ, comparing branches leads to the edited paragraphs.

The printed form is ``root:section;section...`` with a section as
``hash=paragraph,paragraph...`` and a paragraph as its phrase hashes of six
hexadecimal digits each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estatelake.llm.hashing import (BASE, BYTE_VALUES, SEQUENCE_BASE, U64, Words, prefix_sums,
                                    slice_hashes, slices)
from estatelake.session import ship_package

# A phrase ends after one word in this many, on average.
PHRASE_WORDS = 4


class Tree:
    """Fingerprint of one text: printed form and its sorted phrase hashes."""

    __slots__ = ("text", "phrases")

    def __init__(self, text: str, phrases: np.ndarray):
        self.text, self.phrases = text, phrases


def trees(texts: list[bytes]) -> list[Tree]:
    """Fingerprints of a list of UTF-8 texts."""
    out: list[Tree] = []
    for a, b in slices(texts):
        out += _trees(texts[a:b])
    return out


def _trees(texts: list[bytes]) -> list[Tree]:
    words = Words(texts)
    raw = np.frombuffer(words.data, np.uint8)
    n = len(words.starts)
    # Line feeds from the end of each word up to the next word.
    feeds = np.concatenate([[0], np.cumsum(raw == 10)])
    following = np.append(words.starts[1:], len(raw))[:n]
    between = feeds[following] - feeds[words.ends]
    ends_phrase = (words.hashes % U64(PHRASE_WORDS) == 0) | (between > 0)
    last_of_text = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    ends_phrase[last_of_text] = True
    closing = np.flatnonzero(ends_phrase)
    # A phrase reaches from the end of the one before to the end of its last
    # word; a text's first phrase also has its leading, the last its trailing blanks.
    phrase_end = words.ends[closing].copy()
    own = np.searchsorted(words.bounds, closing, side="right") - 1
    final = np.isin(closing, last_of_text)
    phrase_end[final] = words.offsets[own[final] + 1] - 1
    phrase_start = np.concatenate([[0], phrase_end[:-1]]) if len(closing) else phrase_end
    first = np.concatenate([[True], own[1:] != own[:-1]]) if len(closing) else final
    phrase_start[first] = words.offsets[own[first]]
    sums = prefix_sums(BYTE_VALUES[raw], BASE)
    phrases = slice_hashes(sums, phrase_start, phrase_end, BASE)
    printed = (phrases >> U64(40)).astype(">u4")
    digits = printed.tobytes().hex()
    ends_paragraph = (between[closing] > 0) | final
    ends_section = (between[closing] > 1) | final
    node_sums = prefix_sums(phrases, SEQUENCE_BASE)
    borders = np.searchsorted(own, np.arange(len(texts) + 1))
    out = []
    for k in range(len(texts)):
        lo, hi = int(borders[k]), int(borders[k + 1])
        if lo == hi:  # no words: the whole text is blank
            root = hashlib.blake2b(texts[k], digest_size=16).hexdigest()
            out.append(Tree(root + ":", printed[:0]))
            continue
        cuts = np.flatnonzero(ends_paragraph[lo:hi]) + lo + 1
        section_cuts = np.flatnonzero(ends_section[lo:hi]) + lo + 1
        starts = np.concatenate([[lo], section_cuts[:-1]])
        nodes = slice_hashes(node_sums, starts, section_cuts, SEQUENCE_BASE)
        sections = dict(zip(section_cuts.tolist(), nodes.tolist()))
        parts, at, head = [], lo, f"{int(nodes[0]):016x}="
        remaining = iter(section_cuts.tolist()[1:])
        for cut in cuts.tolist():
            parts.append(head + "".join([digits[8 * i + 2:8 * i + 8] for i in range(at, cut)]))
            at = cut
            if cut in sections and cut < hi:
                head = f";{sections[next(remaining)]:016x}="
            else:
                head = ","
        root = hashlib.blake2b(nodes.tobytes() + len(texts[k]).to_bytes(8, "little"), digest_size=16)
        out.append(Tree(f"{root.hexdigest()}:{''.join(parts)}", np.sort(printed[lo:hi])))
    return out


def likeness(a: Tree, b: Tree) -> float:
    """1 for equal roots, else twice the number of shared phrases over all phrases."""
    if a.text == b.text:
        return 1.0
    total = len(a.phrases) + len(b.phrases)
    if not total:
        return 0.0
    values, counts = np.unique(a.phrases, return_counts=True)
    others, other_counts = np.unique(b.phrases, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    return 2.0 * float(np.minimum(counts[i], other_counts[j]).sum()) / total


def differing_paragraphs(a: str, b: str) -> list[int]:
    """Paragraph numbers of fingerprint ``a`` that ``b`` lacks; equal sections are skipped whole."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return []
    sections = set(b.partition(":")[2].split(";"))
    paragraphs = {p for s in sections for p in s.partition("=")[2].split(",")}
    found, number = [], 0
    for section in a.partition(":")[2].split(";"):
        own = section.partition("=")[2].split(",")
        if section not in sections:
            found += [number + i for i, p in enumerate(own) if p not in paragraphs]
        number += len(own)
    return found


def fingerprint_versions(docs: DataFrame, versions: list[str]) -> DataFrame:
    """Fingerprint every text and other versions of it, and compare them.

    For each column named in ``versions`` the result has its fingerprint
    (``<name>_fingerprint``) and how much of the text it keeps (``near_<name>``,
    0 to 1, 1 for equal texts).  The text columns themselves are left out, other
    columns pass through.  Null counts as an empty text.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("text", *versions).schema.fields
    names = [f.name for f in kept]
    added = ["fingerprint"] + [f"{v}_fingerprint" for v in versions] + [f"near_{v}" for v in versions]
    fields = [T.StructField(n, T.DoubleType() if n.startswith("near_") else T.StringType()) for n in added]

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch = whole.slice(at, 128)
                own, *others = ([*trees([t or b"" for t in batch.column(c).cast(pa.large_binary()).to_pylist()])]
                                for c in ["text", *versions])
                columns = [pa.array([t.text for t in own])] + [pa.array([t.text for t in o]) for o in others]
                columns += [pa.array([likeness(a, b) for a, b in zip(own, o)], pa.float64()) for o in others]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns],
                                                 names=names + added)

    return docs.mapInArrow(process, T.StructType(kept + fields))
