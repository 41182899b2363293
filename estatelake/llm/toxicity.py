"""Toxicity scores that see through disguised spelling.

Disguised words ("1d10t", "i d i o t", "stuupid", "@$$") are read as a noisy form of
ordinary ones.  A disguised word becomes a lattice of the characters it may
stand for, and the most likely path under a character language model of the
whole corpus is its restored form (Viterbi decoding).  A linear model over the
restored words and their stems then gives the score; stems catch words that
occur with many endings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.additive_model import held_out, labelled_sample
from estatelake.llm.hashing import BLANK
from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

# Labelled documents used to fit the word weights: a bounded sample.
MAX_FIT_DOCUMENTS = 10_000

# Features with a weight of their own.
LEXICON_SIZE = 4096

# Lengths of the stems (beginnings of words), and how many different words of
# a text must share one for it to count, count more, and count most.
STEM_LETTERS = (4, 5, 6, 7)
STEM_LEVELS = (1, 2, 4)

# A document is called toxic from this score on.
TOXIC_SCORE = 0.3

# The language model's alphabet: 0 is a word border, 1 to 26 are the letters.
SYMBOLS = 27
ORDER = 4

# What a character may stand for besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h", "%": "o",
}
SEPARATORS = ".-_~/\\'\""

# Cost (log-probability) of a letter written more than once, and of a border inside spaced letters.
REPEAT_COST, BORDER_COST = -1.0, -1.0

# Restored forms remembered by one Python worker.
MEMO_WORDS = 400_000

TRAILING_MARKS = re.compile(r"[%$&*#!]{3,}$")
DOUBLE, TRIPLE, REPEATED = re.compile(r"(.)\1"), re.compile(r"(.)\1\1"), re.compile(r"(.)\1+")
NUMBER = re.compile(r"[$+]?\d[\d./-]*[$+]?")
SPACED = re.compile(r"(?<!\S)[\w@$!|*](?:[ \t]+[\w@$!|*]){2,}(?!\S)")


def _fold_table() -> bytes:
    """Latin-1 byte -> alphabet symbol: letters lose case and accents, all else is a border."""
    import unicodedata
    table = bytearray(256)
    for b in range(256):
        base = unicodedata.normalize("NFD", chr(b).lower())[0].replace("ß", "s")
        table[b] = ord(base) - 96 if "a" <= base <= "z" else 0
    return bytes(table)


FOLD = _fold_table()


def fold(text: str) -> bytes:
    return text.encode("latin-1", "replace").translate(FOLD)


def folded_word(word: str) -> str:
    """The word in the letters a to z; letters outside Latin-1 are left out."""
    return "".join(chr(96 + s) for s in fold(word) if s)


def count_ngrams(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Character sequences of length ``ORDER`` over all texts: code and count.

    Each task counts its share in one table of fixed size and emits what is
    not zero, so the counts are combined before they are shuffled.
    """
    ship_package(docs.sparkSession)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                texts = whole.column(0).slice(at, 64).to_pylist()
                s = np.frombuffer(b"\0" * ORDER + b"\0".join(fold(t) for t in texts if t) + b"\0", np.uint8)
                s = s[np.concatenate([[True], (s[1:] | s[:-1]) > 0])].astype(np.int32)
                code = s[:len(s) - ORDER + 1]
                for k in range(1, ORDER):
                    code = code * SYMBOLS + s[k:len(s) - ORDER + 1 + k]
                counts += np.bincount(code, minlength=len(counts))
        codes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(counts[codes])],
                                         names=["code", "n"])

    return (docs.select(text_column).mapInArrow(process, "code int, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


def log_probabilities(codes: np.ndarray, counts: np.ndarray, smooth: float = 2.0) -> np.ndarray:
    """Log-probability of each symbol after its three predecessors, backing off to fewer of them."""
    full = np.zeros(SYMBOLS ** ORDER)
    full[codes] = counts
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        n = full.reshape(-1, SYMBOLS ** order).sum(axis=0).reshape(-1, SYMBOLS)
        below = np.tile(lower.reshape(-1, SYMBOLS), (n.shape[0] // (lower.size // SYMBOLS), 1))
        lower = (n + smooth * below) / (n.sum(axis=1, keepdims=True) + smooth)
    return np.log(lower).astype(np.float32).ravel()


class Restorer:
    """Restores disguised words with the character language model."""

    def __init__(self, log_p: np.ndarray):
        self.log_p = memoryview(log_p)  # gives plain numbers, faster than an array does

    def decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        """Most likely path; each step offers strings (blank: word border) with their costs."""
        context = SYMBOLS ** (ORDER - 1)
        paths = {0: (0.0, "")}
        for step in [*lattice, [(" ", 0.0)]]:
            reached: dict[int, tuple[float, str]] = {}
            for state, (score, text) in paths.items():
                for option, cost in step:
                    s, at = score + cost, state
                    for c in option:
                        code = at * SYMBOLS + (0 if c == " " else ord(c) - 96)
                        s += self.log_p[code]
                        at = code % context
                    if at not in reached or s > reached[at][0]:
                        reached[at] = (s, text + option)
            paths = reached
        return max(paths.values())[1].strip()

    def lattice(self, word: str, doubled: bool = False) -> list[list[tuple[str, float]]]:
        """What each character, or run of one character, of a disguised word may stand for.

        With ``doubled``, a character written twice always stands for two letters.
        """
        steps = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            c, n = run[1], len(run[0])
            letters = folded_word(c) or STANDS_FOR.get(c, "")
            if not letters:
                continue  # separators and other marks inside a word are dropped
            once = [(x, REPEAT_COST if n > 1 else 0.0) for x in letters]
            twice = [(x + x, 0.0 if n == 2 else REPEAT_COST) for x in letters]
            steps.append(once if n == 1 else twice if n == 2 and doubled else once + twice)
        return steps

    def word(self, token: str, doubled: bool = False) -> str:
        """Plain form of one token; empty if it neither has letters nor hides some behind signs.

        Words of other scripts than Latin stay as they are but for repeated characters.
        """
        marks = ".,;:?!\"'()[]{}<>-_~&%#*"
        whole = token.lower()
        token = TRAILING_MARKS.sub("", whole).strip(marks)
        if not token.isascii() and any(c.isalpha() for c in token) and not folded_word(token):
            return REPEATED.sub(r"\1\1" if doubled else r"\1", token)
        if token.isalpha() and not (TRIPLE if doubled else DOUBLE).search(token):
            return folded_word(token)
        if not any(c.isalpha() for c in token):
            token = whole.strip(marks)
            signs = set(token).difference(SEPARATORS)
            if len(signs) < 2 or not signs <= STANDS_FOR.keys() or NUMBER.fullmatch(token):
                return ""
        return self.decode(self.lattice(token, doubled))

    def words(self, token: str) -> set[str]:
        """The likeliest plain form of one token, and the one that keeps its double letters.

        Double letters may disguise a word or belong to it, so both forms count.
        """
        found = {self.word(token)}
        return found | {self.word(token, doubled=True)} if DOUBLE.search(token.lower()) else found

    def spaced(self, letters: str) -> list[str]:
        """Words hidden in letters with blanks between them."""
        steps: list[list[tuple[str, float]]] = []
        for c in letters.lower().split():
            options = folded_word(c) or STANDS_FOR.get(c, "")
            if options:
                if steps:
                    steps.append([("", 0.0), (" ", BORDER_COST)])
                steps.append([(x, 0.0) for x in options])
        return self.decode(steps).split() if steps else []


def has_spaced_letters(text: str) -> bool:
    """Quick test for three single characters in a row."""
    blank = BLANK[np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", np.uint8)]
    if len(blank) < 7:
        return False
    single = blank[:-2] & ~blank[1:-1] & blank[2:]
    return bool((single[:-4] & single[2:-2] & single[4:]).any())


class RestoredWords:
    """Features of whole texts: restored words and stems, with a memory of recent tokens.

    With ``known`` stems given, only those are looked for.
    """

    def __init__(self, log_p: np.ndarray, known: frozenset[str] | None = None):
        self.restorer = Restorer(log_p)
        self.known = known
        self.memo: dict[str, tuple[str, ...]] = {}

    def stems(self, word: str) -> tuple[str, ...]:
        """The word itself, marked as whole, and its beginnings."""
        found = [word + "."] + [word[:k] for k in STEM_LETTERS if len(word) >= k] if word else []
        return tuple(f for f in found if self.known is None or f in self.known)

    def __call__(self, text: str) -> set[tuple[str, int]]:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo, tokens = self.memo, set(text.split())
        for token in tokens.difference(memo):
            memo[token] = tuple({stem for word in self.restorer.words(token) for stem in self.stems(word)})
        counts = Counter(stem for token in tokens for stem in memo[token])
        if has_spaced_letters(text):
            for run in SPACED.finditer(text):
                for word in self.restorer.spaced(run[0]):
                    counts.update(self.stems(word))
        return {(stem, level) for stem, n in counts.items() for level in STEM_LEVELS if n >= level}


@dataclass
class ToxicityModel:
    """Language model of the corpus, and the weight of each telling feature."""

    log_p: np.ndarray
    weights: dict[tuple[str, int], float]
    intercept: float

    def known_stems(self) -> frozenset[str]:
        return frozenset(stem for stem, _ in self.weights)

    def score(self, features: set[tuple[str, int]]) -> float:
        total = self.intercept + sum(self.weights.get(f, 0.0) for f in features)
        return float(1 / (1 + np.exp(-total)))


def fit_weights(documents: list[list[int]], labels: np.ndarray, n_words: int, steps: int = 400,
                penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression with weights of at least 0 over the features present (Adam steps)."""
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    word = np.array([w for d in documents for w in d], dtype=np.int64)
    theta = np.zeros(n_words + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        total = theta[-1] + np.bincount(row, theta[word], len(documents))
        error = (1 / (1 + np.exp(-total)) - labels) / len(labels)
        g = np.append(np.bincount(word, error[row], n_words) + penalty * theta[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta -= 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-9)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                       limit: int = MAX_FIT_DOCUMENTS) -> ToxicityModel:
    """Learn the language model from all texts and feature weights from labelled ones.

    At most about ``limit`` labelled documents are used; of their words and
    stems the ``LEXICON_SIZE`` most typical of label 1 get a weight.  Without
    labelled documents every text scores one half.
    """
    spark = docs.sparkSession
    ngrams = count_ngrams(docs).toPandas()
    log_p = log_probabilities(ngrams["code"].to_numpy(), ngrams["n"].to_numpy())
    shared = spark.sparkContext.broadcast(log_p)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = RestoredWords(shared.value)
        for batch in batches:
            found = [[f"{stem} {level}" for stem, level in sorted(features(t or ""))]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.list_(pa.string()))],
                names=["doc_id", "label", "features"])

    out = work_dir(spark, "labelled-words")
    labelled_sample(docs, labels, label, limit).mapInArrow(
        process, "doc_id long, label double, features array<string>").write.parquet(out)
    sample = spark.read.parquet(out)
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not n:
        return ToxicityModel(log_p, {}, 0.0)
    # How many toxic texts have a feature, times how much more often they do than others.
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    gain = toxic * F.log((toxic / max(positive, 1) + 1e-9) / ((clean + 1) / max(n - positive, 1)))
    lexicon = [r["feature"] for r in
               sample.select("label", F.explode("features").alias("feature")).groupBy("feature")
               .agg(gain.alias("gain")).filter("gain > 0").orderBy(F.desc("gain"), "feature")
               .limit(LEXICON_SIZE).collect()]
    index = spark.createDataFrame([(w, i) for i, w in enumerate(lexicon)], "feature string, i int")
    present = (sample.select("doc_id", F.explode("features").alias("feature"))
               .join(F.broadcast(index), "feature")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("i")).alias("present")))
    rows = sample.select("doc_id", "label").join(present, "doc_id", "left").orderBy("doc_id").collect()
    weights, intercept = fit_weights([r["present"] or [] for r in rows],
                                     np.array([r["label"] for r in rows]), len(lexicon))
    named = [(feature.rsplit(" ", 1), float(w)) for feature, w in zip(lexicon, weights) if w > 0.01]
    return ToxicityModel(log_p, {(stem, int(level)): w for (stem, level), w in named}, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    Null texts count as empty; texts without telling words get the base score.
    An input column named ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*[c for c in docs.columns if c != "score"])

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        features = RestoredWords(own.log_p, own.known_stems())
        for batch in batches:
            scores = [own.score(features(t or "")) for t in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return kept.mapInArrow(process, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out quarter are never used."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    model = fit_toxicity_model(docs, spark.read.parquet(table_path(root, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
