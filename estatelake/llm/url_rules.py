"""Allow and block rules for URLs, matched with a bit-parallel wildcard automaton.

Every rule is a glob over hosts and paths.  All rules are packed side by side
into the bits of a few 64-bit words; one shift, one "and" and one "or" per
word and character then advance every rule at once (Shift-And).  A batch of
URLs is stepped together, character position by character position, so the
cost is a handful of array operations per position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import ship_package
from estatelake.sources.tables import table_path

# The rules of the standard job: (rule, verdict).
PAGE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Separates host and path in the canonical form; byte values end at 255.
SEPARATOR = 256


class RuleAutomaton:
    """All rules as one Shift-And automaton over ``.host<separator>path``.

    A rule ``host/path`` fits its host and every subdomain, and every path
    that starts with its path.  ``*`` stands for any run of characters and
    ``?`` for one character; neither crosses from the host into the path.
    """

    def __init__(self, rules: list[str]):
        symbols: list[tuple[int | None, bool]] = []
        first, last = [], []
        for rule in rules:
            host, slash, path = rule.partition("/")
            first.append(len(symbols))
            part = [[b, False] for b in b"." + host.encode()] + [[SEPARATOR, False]]
            part += [[b, False] for b in (slash + path).encode()]
            packed: list[list] = []
            for symbol, _ in part:
                if symbol == ord("*"):
                    packed[-1][1] = True
                else:
                    packed.append([None if symbol == ord("?") else symbol, False])
            packed[-1][1] = True  # whatever follows the rule's own path
            symbols += packed
            last.append(len(symbols) - 1)
        self.words = max(1, -(-len(symbols) // 64))
        self.steps = np.zeros((257, self.words), dtype=np.uint64)
        self.stays = np.zeros(self.words, dtype=np.uint64)
        self.starts = np.zeros(self.words, dtype=np.uint64)
        for i, (symbol, star) in enumerate(symbols):
            word, bit = i // 64, np.uint64(1 << (i % 64))
            if symbol is None:
                self.steps[:SEPARATOR, word] |= bit
            else:
                self.steps[symbol, word] |= bit
            if star:
                self.stays[word] |= bit
        for i in first:
            self.starts[i // 64] |= np.uint64(1 << (i % 64))
        self.last = last

    def matches(self, urls: list[tuple[bytes, bytes]]) -> np.ndarray:
        """Boolean matrix: does URL ``i`` (host, path) fit rule ``j``?"""
        texts = [np.concatenate([np.frombuffer(b"." + h, np.uint8).astype(np.int16),
                                 np.array([SEPARATOR], np.int16),
                                 np.frombuffer(p, np.uint8).astype(np.int16)]) for h, p in urls]
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate(texts) if texts else np.zeros(0, np.int16)
        at = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.zeros((len(texts), self.words), dtype=np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        active = len(texts)
        for step in range(int(lengths[0]) if len(texts) else 0):
            while lengths[active - 1] <= step:
                active -= 1
            symbol = flat[at[:active] + step]
            now = state[:active]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            # A rule's first state is entered at every position of the host; it
            # never inherits the last state of the rule packed before it.
            moved = ((moved & ~self.starts) | self.starts) & self.steps[symbol]
            stay = np.where((symbol != SEPARATOR)[:, None], now & self.stays, np.uint64(0))
            state[:active] = moved | stay
        out = np.zeros((len(texts), len(self.last)), dtype=bool)
        for j, bit in enumerate(self.last):
            out[order, j] = (state[:, bit // 64] >> np.uint64(bit % 64)) & one == one
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides (of equally long ones, the first given).
    Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``.
    A null URL or one without ``://`` has an empty host and path and fits no
    rule.  Input columns named like the four results are replaced.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r[0]))
    texts = [r[0] for r in ranked]

    @F.pandas_udf("int")
    def best_rule(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        automaton = RuleAutomaton(texts)
        for hosts, paths in parts:
            fits = automaton.matches([(h.encode(), p.encode()) for h, p in zip(hosts, paths)])
            found = fits.argmax(axis=1) if texts else np.zeros(len(hosts), dtype=int)
            yield pd.Series(np.where(fits.any(axis=1), found, -1), dtype="int32")

    def pick(values: list[str]) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]).cast("array<string>"), F.col("_rule"))

    url = F.col(url_column)
    return (pages.withColumns({"host": url_host(url), "path": url_path(url)})
            .withColumn("_rule", best_rule("host", "path"))
            .withColumns({"rule": pick(texts),
                          "verdict": F.coalesce(pick([r[1] for r in ranked]), F.lit(default))})
            .drop("_rule"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
