"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm import (additive_model, decontamination, merkle, near_duplicates, packing, passages,
                            repeated_bytes, toxicity, url_rules, warc)

WORDS = "river stone cloud maple ember quiet north candle velvet harbor signal meadow".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared = prose(99, 80)
    return {1: prose(1, 120), 2: f"{prose(2, 30)} {shared} {prose(3, 20)}", 3: None, 4: "", 5: " \n\t ",
            6: f"{prose(4, 55)}\n{shared}", 7: prose(1, 120), 8: prose(1, 119) + " changed", 9: "é" * 500,
            10: "one", 11: "one", 12: "ab" * 400, 13: prose(5, 49), 14: prose(5, 49) + " more"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A clashing column name and a row without an id belong to the odd cases.
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")


def test_passages_match_brute_force(docs, texts):
    first: dict[tuple, int] = {}
    for i, t in texts.items():
        w = (t or "").split()
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    expected = {}
    for i, t in texts.items():
        w = (t or "").split()
        lost = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        expected[i] = [x for j, x in enumerate(w) if j not in lost]
    got = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs).collect()}
    assert {i: (t or "").split() for i, t in got.items()} == expected
    assert got[3] is None and got[2] == texts[2]


def test_every_pair_of_positions_has_a_common_anchor():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def assert_repeated_bytes_removed(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count: dict[bytes, int] = {}
    for t in data.values():
        for k in range(len(t) - 199):
            count[t[k:k + 200]] = count.get(t[k:k + 200], 0) + 1
    removed = {r["doc_id"]: r["removed"] for r in repeated_bytes.repeated_ranges(docs).collect()}
    for i, t in data.items():
        lost = {j for k in range(len(t) - 199) if count[t[k:k + 200]] > 1 for j in range(k, k + 200)}
        kept, spans = repeated_bytes.kept_bytes(t, removed.get(i))
        assert kept == bytes(b for j, b in enumerate(t) if j not in lost), i
        assert spans == sum(j - 1 not in lost for j in lost), i


def test_repeated_bytes_match_brute_force(docs, texts):
    assert_repeated_bytes_removed(docs, texts)


def test_no_merge_grows_with_the_texts_that_share_a_passage(spark, monkeypatch):
    # Made-up texts: own words around one passage; every tenth also shares some words after it.
    shared = prose(99, 32)
    texts = {i: f"{prose(2 * i + 1000, 16)} {shared} {prose(i // 10 if i % 10 < 2 else 2 * i + 1001, 16)}"
             for i in range(2500)}
    merge, most = repeated_bytes.repeated_windows, 2 * repeated_bytes.MERGE_BYTES

    def bounded(pieces, copies, width):
        assert sum(map(len, pieces)) <= most
        return merge(pieces, copies, width)

    monkeypatch.setattr(repeated_bytes, "repeated_windows", bounded)
    assert_repeated_bytes_removed(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_brute_force(docs, texts, size):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.near_duplicate_groups(docs, size=size).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_odd_sketches_estimate_high_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2 ** 63, 1000).astype(np.uint64)
    b = np.concatenate([a[:950], rng.integers(0, 2 ** 63, 50).astype(np.uint64)])
    sketches = [near_duplicates.odd_sketch(near_duplicates.min_hashes(np.unique(s))) for s in (a, b)]
    assert near_duplicates.sketch_similarity(*sketches) == pytest.approx(950 / 1050, abs=0.1)


def test_contamination_spans_point_into_the_original_text(spark):
    question = "What IS the name, of the river that runs past the old stone mill today?"
    rows = [(1, "Intro... " + question.upper() + " The end."), (2, "nothing here"), (3, None), (4, "Say forty-two!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, "forty two"), (9, None), (7, question)],
                                      "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert got[1]["items"] == ["7"] and got[1]["contaminated"]
    span = got[1]["hit_spans"][0]
    assert rows[0][1][span["start"]:span["end"]] == question.upper().rstrip("?")
    assert got[4]["n_hit"] == 2 and got[4]["items_sha256"] == hashlib.sha256(b"8").hexdigest()
    assert not got[2]["contaminated"] and got[3]["n_words"] == 0


def test_hit_words_match_brute_force():
    rng = random.Random(8)
    words = "a b c".split()
    items = [(str(i), " ".join(rng.choices(words, k=rng.choice([1, 3, 5, 6, 9, 20])))) for i in range(12)]
    items += [("again", items[0][1]), ("none", "...")]
    for width in (1, 2, 5, 6, 13):
        index = decontamination.ItemIndex(items, width)
        for _ in range(40):
            text = rng.choices(words + ["new"], k=30) + items[rng.randrange(12)][1].split() + rng.choices(words, k=5)
            hit, found = set(), set()
            for item_id, item in items:
                own = item.split() if item != "..." else []
                size = min(width, len(own))
                for k in range(len(own) - size + 1 if own else 0):
                    for at in range(len(text) - size + 1):
                        if text[at:at + size] == own[k:k + size]:
                            hit |= set(range(at, at + size))
                            found.add(item_id)
            n, got, ids = index.scan(" ".join(text))
            assert (n, {i for i, h in enumerate(got) if h}, ids) == (len(text), hit, found)


def test_url_rules(spark):
    urls = ["http://A.example.ORG/es/1?x", "http://example.org/en/12", "http://fake.com/fr/#a", "http://orgs/x",
            "http://com/de/", None, "no scheme", "http://x.net/a.org/", "http://example.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, url_rules.PAGE_RULES).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("com/fr/", "allow"),
                   3: (None, "allow"), 4: ("com/de/", "block"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "allow")}


def test_url_wildcards_and_long_rules():
    automaton = url_rules.RuleAutomaton(["shop*.example/a?c*z", "x" * 70 + ".net/", "*/private"])
    fits = automaton.matches([(b"shop12.example", b"/abc--z!"), (b"x" * 70 + b".net", b"/"), (b"q", b"/private/1")])
    assert fits.tolist() == [[True, False, False], [False, True, False], [False, False, True]]


def test_packing_round_trip(spark, docs, texts):
    import zlib

    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        own = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc_id)
        assert own[-1][0] + own[-1][1] == len(ids) and all(n == 128 for _, n, _ in own[1:])
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in own)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    sequence, _ = packing.best_fit(lengths, 100, 3, 100 * 100, rule)
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths).max() <= 100


def test_fingerprints_compare_versions(spark):
    rows = [(1, prose(1, 120), prose(1, 119) + " changed", "x"), (2, "a b", "a b", "x"), (3, None, "", "x"),
            (4, "é" * 500, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprints string")
    got = {r["doc_id"]: r for r in merkle.fingerprint_versions(docs, ["edited"]).collect()}
    assert 0.9 < got[1]["near_edited"] < 1 and got[4]["near_edited"] == 0
    for i in (2, 3):
        assert got[i]["near_edited"] == 1 and got[i]["fingerprint"] == got[i]["edited_fingerprint"]
    assert len({r["fingerprint"] for r in got.values()}) == 4
    a, b = merkle.trees([b"same line here\nold line\nlast", b"same line here\nnew line\nlast"])
    assert merkle.differing_paragraphs(a.text, b.text) == [1]


def test_short_texts_with_similar_hashes_stay_apart(spark):
    # The shingle hashes of these two words share their upper half.
    docs = spark.createDataFrame([(1, "word171535"), (2, "word135685")], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs, size=2).collect()
    assert {r["component_id"] for r in groups} == {1, 2}


def test_special_tokens_have_their_own_ids(spark):
    import zlib

    from tokenizers import Tokenizer
    text = "one<|endoftext|>two <|endoftext|>"
    folder = os.environ["TOKENIZER_DIR"]
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    row = packing.pack_with_vocabulary(spark.createDataFrame([(1, text)], "doc_id long, text string"), folder).first()
    assert row["ids_crc32"] == zlib.crc32(np.array(ids + [2], dtype="<u4").tobytes())


def test_repeated_ids_are_returned_once(spark):
    texts = [prose(i, 60) for i in (1, 2)]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[0]), (1, texts[1]), (3, texts[1])], "doc_id long, text string")
    found = [r["doc_id"] for r in repeated_bytes.repeated_ranges(docs).collect()]
    assert sorted(found) == [1, 2, 3]


def test_pipeline_passes_columns_with_clashing_names_through(spark, data_root, tmp_path):
    import corpus_pipeline
    names = ["removed", "_id", "score", "items", "others", "n_words"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names}).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    before = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    rows = docs.collect()
    assert before / 2 < len(rows) < before
    assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
    assert corpus_pipeline.pack(spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(rows)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 200
    pages = spark.createDataFrame([(1, "u", long), (2, "u\r\nv", long), (3, None, None), (4, "u", "short"), (5, "u", "short")],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    index = warc.normalise_archives(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(index, str(tmp_path / "b")).collect()}

    def expected(text, kind="response", refers=None):
        return len(text.encode()), hashlib.sha1(text.encode()).hexdigest(), kind, refers

    assert got == {1: expected(long, "revisit", 2), 2: expected(long), 3: expected(""), 4: expected("short"),
                   5: expected("short")}


def test_disguised_words_are_restored():
    text = np.frombuffer(toxicity.fold(" the grumpy goblin sat on a log and the goblin sang " * 50), np.uint8).astype(int)
    codes = sum(text[k:len(text) - 3 + k] * toxicity.SYMBOLS ** (3 - k) for k in range(4))
    restorer = toxicity.Restorer(toxicity.log_probabilities(*np.unique(codes, return_counts=True)))
    assert [restorer.word(w) for w in ["g0bl1n", "goooblin", "g.o.b.l.i.n", "Goblin,", "123"]] == ["goblin"] * 4 + [""]
    assert restorer.spaced("g o b l i n") == ["goblin"]
    assert restorer.words("Gobblin") == {"goblin", "gobblin"} and restorer.word("ggoblin") == "goblin"
    assert restorer.word("$@+") == "sat" and restorer.words("$@++") == {"sat", "satt"}
    assert [restorer.word(w) for w in ["$100", "3.50$", "***", "50%", "|--|"]] == [""] * 5


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, sf001, label):
    job = additive_model.document_quality if label == "quality" else toxicity.document_toxicity
    scored = job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out").collect()
    right = sum(r["predicted"] == r[label] for r in scored)
    assert right >= 0.9 * len(scored)


def test_empty_tables_give_empty_results(docs, spark):
    nothing = docs.limit(0)
    assert passages.remove_passages(nothing).count() == 0
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert repeated_bytes.repeated_ranges(nothing).count() == 0
    assert packing.pack_documents(nothing, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0


def test_words_of_other_scripts_are_features():
    restorer = toxicity.Restorer(toxicity.log_probabilities(np.array([], int), np.array([], int)))
    assert restorer.words("Гоблин!!!") == {"гоблин"}
    assert restorer.words("гоооблин,") == {"гоблин", "гооблин"}
    assert restorer.words("ванна") == {"вана", "ванна"}
    assert restorer.words("...") == {""}


def test_other_scripts_are_scored_by_their_words(spark):
    # Made-up texts: every third one calls somebody a goblin, in Cyrillic and Greek letters.
    names, calm = ["гоблин", "γκόμπλιν"], ["сегодня хорошая погода", "σήμερα έχει ήλιο"]
    texts = [(i, f"{calm[i % 2]} {i}" + (f" ты {names[i % 2]}" if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "en", i % 3 == 0, 0) for i, _ in texts], "doc_id long, lang string, toxic boolean, quality int") \
        .withColumn("toxic", F.col("toxic").cast("int"))
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert all((r["score"] >= toxicity.TOXIC_SCORE) == (r["doc_id"] % 3 == 0) for r in scored)
