"""Training-text operators against brute force, exact round trips and planted cases, with odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlab.llm import (bpe, htmltext, jaccard, language, lattice, neighbours, outliers, packing, passages, quality)
from flightlab.llm.components import connected_components
from flightlab.llm.storage import stored
from flightlab.session import ship_package

BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made up for the tests: null, empty, blank, special, repeated and very long texts.
ODD = [None, "", " \n\t ", "a", "x <|endoftext|> y", "word " * 30_000, "same text here", "same text here", "日本語  🎉", "a\n \n b"]


@pytest.fixture
def odd(spark):
    ship_package(spark)
    # The extra columns bear names that the operators use themselves.
    return spark.createDataFrame([(i, t, None, None, "n", 1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, lang string, source string, id string, removed int")


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_encoding_equals_the_tokenizers_library(odd):
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choice(" \n\tab'stre1.,é") for _ in range(40)) for _ in range(500)]
    ids, counts = bpe.codec(BYTE_BPE).encode([t.encode() for t in texts])
    parts = np.split(ids, np.cumsum(counts)[:-1])
    expected = Tokenizer.from_file(BYTE_BPE).encode_batch(texts, add_special_tokens=False)
    assert [p.tolist() for p in parts] == [e.ids for e in expected]
    back = odd.select("text", bpe.decode(bpe.encode(F.col("text"), BYTE_BPE), BYTE_BPE).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in back)


def test_packing_places_every_piece_without_gaps(odd):
    rows = packing.pack(packing.token_pieces(odd, BYTE_BPE, capacity=64), capacity=64).collect()
    by_sequence = {}
    for r in rows:
        assert len(r["ids"]) == r["length"] <= 64
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert {r["doc_id"] for r in rows} == set(range(len(ODD)))
    assert packing.pack(packing.token_pieces(odd.limit(0), BYTE_BPE)).count() == 0


def test_statistics_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + ["\n".join(" ".join(rng.choice("ab#") for _ in range(rng.randint(0, 12))) for _ in range(8)) for _ in range(60)]

    def expected(text):
        words = words_of(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", outliers.text_statistics(F.col("t")).alias("s"))
    for r in rows.collect():
        s = r["s"]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == expected(r["t"])


def test_outlier_rules_reject_the_odd_one(spark, odd):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["plain", "words", "of", "the", "text", "x,"]) + str(rng.randint(0, 99)) for _ in range(60)) for _ in range(80)]
    texts.append(" ".join(f"{i}$$$$" for i in range(60)))
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in outliers.judge_documents(docs).where("not kept").collect()] == [80]
    assert outliers.judge_documents(odd).count() == len(ODD)
    assert outliers.judge_documents(odd.limit(0)).count() == 0


def test_outlier_shapes_come_from_the_majority(spark):
    # Made-up statistics: four in five rows follow one correlated shape, the others lie together elsewhere.
    rng = np.random.default_rng(5)
    usual = rng.multivariate_normal([2, 1, 1, 1], [[0.2, 0.1, 0, 0], [0.1, 0.2, 0, 0], [0, 0, 0.1, 0], [0, 0, 0, 0.1]], 800)
    strange = rng.normal([6, 6, 6, 6], 0.1, (200, 4))
    large, small = [("en", "big", *map(float, r)) for r in (*usual, *strange)], [("en", None, *map(float, r)) for r in usual[:3]]
    rows = spark.createDataFrame(large + small, "lang string, source string, " + ", ".join(f"{f} double" for f in outliers.FEATURES))
    shapes = outliers.robust_shapes(rows)
    assert {r["pool"]["source"] for r in shapes.collect()} == {"big", None}
    judged = outliers.with_shapes(rows.withColumn("pool", F.struct("source")), shapes).withColumn("far", outliers.distance(F.col) > outliers.MAX_DISTANCE)
    assert judged.where("far").count() == judged.where("far and word_length > 5").count() == 200


def test_source_size_changes_its_shape_smoothly(spark):
    # Made-up statistics: a source that differs from its language, with one document more each time.
    rng = np.random.default_rng(6)
    own, rest = rng.normal(3, 0.1, (202, 4)), rng.normal(2, 0.1, (400, 4))
    means = []
    for n in (199, 200, 201):
        rows = [("en", "own", *map(float, r)) for r in own[:n]] + [("en", "rest", *map(float, r)) for r in rest]
        table = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{f} double" for f in outliers.FEATURES))
        means.append(outliers.robust_shapes(table).where("pool.source = 'own'").first()["mean_0"])
    assert 2.3 < min(means) and max(means) < 2.8 and max(means) - min(means) < 0.02


def test_near_duplicates_equal_brute_force(spark, odd):
    ship_package(spark)
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        base = [str(rng.randint(0, 500)) for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(6):
            copy = [w if rng.random() > 0.02 else "new" + str(rng.random()) for w in base]
            texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))) if (w := words_of((t or "").lower())) else frozenset() for t in texts]
    labels = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                labels[i] = labels[j] = min(labels[i], labels[j])
        if all(labels[x] == x for x in set(labels)):
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs, size=3, percent=80).collect()}
    assert found == {i: (len(s), labels[i]) for i, s in enumerate(sets)}
    assert jaccard.near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_threshold_share_more_marks_than_are_left_out(percent):
    rng = np.random.default_rng(5)
    levels = jaccard.size_levels(percent, 1 << 40)
    for size in [11, 20, 71, 72, 300, 2000, 9000] * 5:
        own = jaccard.differing(size, percent) // 2
        grams = np.unique(rng.integers(0, 1 << 63, size + own, dtype=np.uint64) * np.uint64(2))
        rng.shuffle(grams)
        a, b = np.sort(grams[:size]), np.sort(grams[own:])
        assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
        shared = np.intersect1d(jaccard.signatures(a, percent, levels), jaccard.signatures(b, percent, levels))
        level = int(np.searchsorted(levels, size, side="right"))
        own_level = (shared & np.uint64((1 << jaccard.LEVEL_BITS) - 1)) == level
        assert own_level.sum() > jaccard.spare_marks(levels[level] - 1, percent)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(None, 5), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {100 + i: 100 for i in range(1, 20)}


def test_repeated_passage_is_cut_once(spark, odd):
    ship_package(spark)
    passage = " ".join(f"Sentence number {i} has six words." for i in range(9))
    docs = spark.createDataFrame([(1, "First text. " + passage), (2, "Other text. Yes. " + passage + "\nIts end."), (3, "Yes. Clean.")],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    assert rows[1]["text"] == "First text. " + passage and rows[3]["text"] == "Yes. Clean."
    assert rows[2]["text"] == "Other text. Yes. Its end."
    start, end = rows[2]["removed"][0]
    assert docs.collect()[1]["text"][start:end].strip() == passage
    kept = passages.remove_repeats(odd)
    assert kept.count() == len(ODD) and kept.where("text is null").count() == 1
    assert passages.remove_repeats(odd.limit(0)).count() == 0


def test_passage_within_sentences_is_cut(spark):
    ship_package(spark)
    rng = random.Random(5)
    # Made-up words; the passage has no whole sentence, and the last text repeats itself.

    def new(n):
        return " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))

    passage = f"{new(20)}. {new(20)}"
    texts = [f"{new(9)} {passage} {new(7)}. {new(30)}", f"{new(12)} {passage.upper()} {new(5)}.", "again " * 60,
             f"{new(4)}. {' '.join(passage.split()[:24])} {new(3)}"]
    rows = passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], texts[1].replace(passage.upper() + " ", ""), " ".join(["again"] * 25), texts[3]]


def test_passage_removal_computes_in_one_python_worker_per_task(spark, monkeypatch):
    plans = []

    def planned(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(passages, "stored", planned)
    # Local rows that go through Python on the way to a table would start more workers.
    text = " ".join(f"w{i}" for i in range(40))
    docs = stored(spark.range(2).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")), "docs")
    monkeypatch.setattr(SparkContext, "parallelize", lambda *_: pytest.fail("rows went through Python"))
    rows = passages.remove_repeats(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [text, ""]
    assert max(len(re.findall("ArrowEvalPython|MapInArrow", plan)) for plan in plans) == 1


def test_neighbours_equal_brute_force(spark):
    ship_package(spark)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[7] = vectors[9] = vectors[3]
    odd_rows = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd_rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table.where("vec_id % 50 = 0 or vec_id = 3"), table, block_rows=64, query_rows=4).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    for query in (0, 3, 50, 250):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        expected = np.lexsort((np.arange(300), -cosines))[:5].tolist()
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == expected


def test_page_text_is_the_article():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy it</div>
        <article><h1>Short &amp; bold</h1><p>This is the first of the long paragraphs that the article of this page has.</p>
        <p>Tiny.</p><div class="comments"><p>I do not like it at all, and this is what I have to say.</p></div></article>
        <footer>Imprint</footer></body></html>"""
    assert htmltext.main_text(page) == ("Short & bold\nThis is the first of the long paragraphs that the article of this page has.\nTiny.")
    assert htmltext.main_text("") == "" and htmltext.main_text("<p") == ""


@pytest.mark.parametrize("page", [
    '<article class="post category-social">{0}</article>', '<div class="has-sidebar">{0}</div>', '<body style="overflow: hidden">{0}',
    '<article><p class="ad">Buy it{0}</article>', '<article><ul><li class="ad"><p>Buy it<li>{0}</ul></article>',
    '<article><div><p class="ad">Buy it</div>{0}</article>', '<div class="cookie-banner"><p>Buy<p>it</div>{0}'])
def test_marked_parts_do_not_take_the_article_along(page):
    text = "This is the first of the long paragraphs that the article of this page has."
    assert htmltext.main_text(page.format(f"<p>{text}<p>{text}")) == f"{text}\n{text}"


@pytest.mark.parametrize("text", [
    "La notte scorsa una forte pioggia ha colpito tutta la regione, allagando strade, cantine e campi coltivati.",
    "Wczoraj wieczorem silny deszcz zalał ulice miasta, a strażacy pracowali przez całą noc bez przerwy.",
    "昨夜の大雨で市内の道路が冠水し、消防隊が一晩中排水作業に追われました。" * 2])
def test_articles_in_languages_without_stop_words_stay(text):
    page = f'<article><p>{text}</p><div><a href="/">Home</a> <a href="/b">Altro</a></div><p>{text}</p></article>'
    assert htmltext.main_text(page) == f"{text}\n{text}"


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "user-comments", "site-footer", "page-header", "related-posts",
                                  "left-sidebar", "ad-slot"])
def test_marked_names_with_neutral_words_are_left_out(name):
    text = "This is the first of the long paragraphs that the article of this page has."
    assert htmltext.main_text(f'<body><div class="{name}"><p>{text} Not.</p></div><div class="post-body entry-header"><p>{text}</p></div>') == text


def test_languages_and_quality_on_planted_rows(spark, odd):
    texts = [(f"the cat and the dog number {i}", "en") for i in range(40)] + [(f"der hund und die katze nummer {i}", "de") for i in range(40)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    model = language.fit(docs)
    scorer = language.Scorer(model)
    assert scorer.classify(["the dogs", "katzen und hunde", "12 34", "", "½ ²"])[0] == ["en", "de", "und", "und", "und"]
    for rows in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        assert language.Scorer(language.fit(rows)).classify(["the dogs"]) == (["und"], [0.0])
    assert odd.select(language.predict(spark, F.col("text"), model).alias("p")).where("p.score between 0 and 1").count() == len(ODD)
    labelled = docs.select(F.when(F.col("lang") == "en", F.col("text")).otherwise(F.lit("$$$ ### !! $$$ ###")).alias("text"),
                           (F.col("lang") == "en").cast("int").alias("quality"))
    fitted = quality.fit(labelled.select("quality", quality.text_vector(F.col("text")).alias("vector")))
    scores = [r[0] for r in labelled.select(fitted.score(quality.text_vector(F.col("text")))).collect()]
    assert min(scores[:40]) > 0.7 > max(scores[40:])
    assert quality.fit(labelled.limit(0).select("quality", quality.text_vector(F.col("text")).alias("vector"))).log_priors == [0.0, 0.0]


def test_rare_languages_are_learnt_and_copies_count_once(spark):
    rows = [(f"the cat and the dog number {i}", "en") for i in range(3000)] + [("copied words", "en")] * 1500 + [("der hund und die katze", "de")] * 2
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), sample_rows=100)
    assert language.Scorer(model).classify(["die katze", "the cat"])[0] == ["de", "en"]
    scores = np.exp(model.word_scores[:, model.languages.index("en")])
    assert scores[model.words["cat"]] > 0.1 and "copied" not in model.words


def test_lattice_sums_over_all_spellings(odd):
    matcher, lengths, scores = lattice.vocabulary(PIECES)

    def brute(text):
        if not text:
            return 1.0
        total = math.exp(lattice.BYTE_SCORE * len(text[0].encode())) * brute(text[1:])
        return total + sum(math.exp(scores[matcher.get(text[:n])]) * brute(text[n:]) for n in range(1, len(text) + 1) if text[:n] in matcher)

    words = ["the", "where", "a", "é"]
    found = lattice.word_scores(words, PIECES, scores)[0]
    assert np.allclose(found, [math.log(brute(lattice.WORD_START + w)) for w in words])
    rows = lattice.score_texts(odd, F.col("doc_id") > 3, PIECES).collect()
    assert len(rows) == len(ODD) and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
