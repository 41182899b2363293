"""Collocations, spelling variants and SimHash groups against brute-force versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from estatelake.llm import phrases, simhash, spelling, texts

LOWER = {c: c + 32 for c in range(65, 91)}


def rows_of(got, *columns):
    return sorted((tuple(r[c] for c in columns) for r in got.collect()), key=repr)


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Texts over few words, so that phrases repeat, and odd rows."""
    rng = random.Random(seed)
    words = "the old Mill by a river, runs: slow and\tcold over grey stone. until\nit É meets sea!".split(" ")
    rows = [(i, rng.choice(["nl", "de", None]), " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=60)))
            for i in range(n)]
    return rows + [(n, "nl", None), (n + 1, "nl", ""), (n + 2, None, " \n "), (n + 3, "fr", "one"), rows[0], rows[0],
                   (None, "de", "the old Mill")]


def brute_collocations(rows, limit, least):
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        ranked = []
        for p in found.keys() - covered:
            score, k = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("limit", [3, 40, 10000])
def test_collocations_match_brute_force(spark, limit):
    rows = made_up_texts(1, 80)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, phrase string, n int")
    got = phrases.collocations(docs, limit=limit, least_count=4)
    assert rows_of(got, *got.columns) == brute_collocations(rows, limit, 4)


def test_long_texts_are_cut_between_words(monkeypatch):
    text = (b"one two, three four five\nsix seven " * 3 + b"x" * 50 + b" end").strip()
    for size in (1, 7, 30, 1000):
        parts = list(texts.pieces(text, size))
        assert b"".join(parts) == text and [w for p in parts for w in p.split()] == text.split()
        monkeypatch.setattr(phrases, "pieces", lambda t, size=size: texts.pieces(t, size))
        found = Counter(p for known, words in phrases.sentences(text, 2) for p in phrases.phrases(words, known, 3))
        assert found == Counter(b" ".join(w[i:i + 3]) for s in re.split(b"[,\n]", text) for w in [s.split()]
                                for i in range(len(w) - 2))
        monkeypatch.setattr(simhash, "pieces", lambda t, size=size: texts.pieces(t, size))
        hashes = [h for part in simhash.shingle_hashes(text, 2) for h in part.tolist()]
        w = text.split()
        assert hashes == [xxhash.xxh64_intdigest(b" ".join(w[i:i + 2]), seed=42) for i in range(len(w) - 1)]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


@pytest.mark.parametrize("shortest", [6, 3])
def test_spelling_variants_match_brute_force(spark, shortest):
    rng = random.Random(3)
    words, letters = ["river", "meadow", "harbour", "überall", "aaaaaa", "banana", "çédille"], "abcnrü"
    occurrences = []
    for word in words:
        count = 400
        for _ in range(25):
            occurrences += [word.upper() if word.isascii() else word] * count
            k, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:k] + ("" if kind == 0 else rng.choice(letters)) + word[k + (kind != 1):]
            count = max(2, count // rng.choice([1, 2, 6]))
    rng.shuffle(occurrences)
    rows = [(" 1".join(occurrences[i:i + 300]), "x") for i in range(0, len(occurrences), 300)]
    docs = spark.createDataFrame(rows + [(None, "x"), ("", "x"), ("12 ж", "x")], "text string, word string")
    got = spelling.spelling_variants(docs, shortest_word=shortest)

    count = {w: n for w, n in Counter(o.translate(LOWER) for o in occurrences).items() if n >= 5 and len(w) >= shortest}
    near = {a: [b for b in count if one_edit(a, b)] for a in count}
    form = {a: min(near[a], key=lambda b: (-count[b], b)) for a in count if near[a]}
    form = {a: b for a, b in form.items() if count[b] >= 5 * count[a]}
    expected = []
    for word in count:
        root = word
        while root in form:
            root = form[root]
        expected.append((word, form.get(word), root, count[word], len(near[word]), count.get(form.get(word))))
    assert form and rows_of(got, "word", "form", "root", "n", "n_near", "form_n") == sorted(expected, key=repr)


def test_spelling_variants_send_no_vocabulary_to_every_executor(spark):
    words = spark.createDataFrame([("harbour", 9), ("harbor", 40)], "word string, n long")
    docs = spark.createDataFrame([("harbour " * 9 + "harbor " * 50,)], "text string")
    for df in (spelling.near_words(words, 6), spelling.spelling_variants(docs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert df.count() == 2


def expected_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: top(i) for i in prints}


@pytest.mark.parametrize("block", [8192, 20])
def test_simhash_groups_match_brute_force(spark, monkeypatch, block):
    # A small block makes the lists of near copies long enough to be split.
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    base = [f"w{rng.randrange(1000)}" for _ in range(150)]
    docs = {}
    for i in range(160):
        words = list(base) if i % 2 else [f"v{rng.randrange(1000)}" for _ in range(30)]
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"U{rng.randrange(1000)}"
        docs[i * 10**16 - 8 * 10**17] = " ".join(words)
    docs |= {1: None, 2: "", 3: " \t", 4: "One", 5: "one"}

    prints = {}
    for i, text in docs.items():
        w = (text or "").translate(LOWER).split()
        runs = [" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()] + [(None, "one", "x")],
                                  "doc_id long, text string, print string")
    groups = expected_groups(prints, 4)
    got = simhash.simhash_groups(table, width=4, bits=4)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in docs}


def test_other_distances_find_all_links(spark):
    rng = random.Random(6)
    prints = {i: rng.getrandbits(64) for i in range(3)}
    for i in range(3, 120):
        near = prints[rng.randrange(i)]
        for _ in range(rng.randrange(9)):
            near ^= 1 << rng.randrange(64)
        prints[i] = near
    import numpy as np
    values = np.array(sorted(set(prints.values())), dtype=np.uint64)
    for bits in range(8):
        masks = [np.uint64(m) for m in simhash.list_positions(bits)]
        for a in values:
            for b in values[np.bitwise_count(values ^ a) <= bits]:
                assert any(a & m == b & m for m in masks)


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], "doc_id long, lang string, text string")
    for result in (phrases.collocations(nothing), spelling.spelling_variants(nothing), simhash.simhash_groups(nothing)):
        assert result.count() == 0
