"""The stages from raw documents to packed sequences, and the scores they rest on, over small made-up tables."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightlab.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, words=120):
    return " ".join(rng.choice(["rain", "river", "stone", "house", "green", "light"]) + str(rng.randrange(500)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents, near copies, a repeated row, missing and repeated ids, and an empty text."""
    rng = random.Random(8)
    texts = [made_up_text(rng) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100, texts[0] + " more"), (None, texts[1] + " more"), (None, made_up_text(rng)), (None, made_up_text(rng)), (5, made_up_text(rng)),
             (7, texts[7]), (200, ""), (201, None)]
    rows += [(300 + i, made_up_text(rng, 60).replace(" ", " !! ## ")) for i in range(6)]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300)) for i, t in rows if i is not None and t]
    spark.createDataFrame(sorted(set(labels)), "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, rows


def test_stages_keep_good_documents_with_any_id(spark, folder):
    path, rows = folder
    good = sorted(((i, t) for i, t in rows if t and (i is None or i < 300)), key=str)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    ruled = stages["quality rules"](spark, docs, path)
    assert ruled.columns == docs.columns and set(good) <= set(found(ruled)) and not {200, 201} & {i for i, _ in found(ruled)}
    assert found(stages["quality classifier"](spark, docs.where("text != ''"), path)) == good
    single = found(stages["near duplicates"](spark, docs.where("text != ''"), path))
    left_out = {(100, rows[0][1] + " more"), (None, rows[1][1] + " more")}
    assert single == sorted({(i, t) for i, t in rows if t} - left_out, key=str)
    cut = stages["repeated passages"](spark, docs, path)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    packed = stages["packing"](spark, docs, path).collect()
    assert len(packed) >= len(rows) and all(r["offset"] + r["length"] <= 2048 for r in packed)


def test_stages_accept_an_empty_table(spark, folder):
    path, _ = folder
    empty = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    assert [stage(spark, empty, path).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_word_counts_and_base_score_equal_brute_force(spark, folder):
    path, rows = folder
    # Likelihoods are summed by id, so ids have to be unique here.
    known = [(i, (t or "").lower().split() + [None]) for i, t in rows if i not in (None, 5, 7)]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, words in known if not held_out(i) for w in words)
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id not in (5, 7)")
    docs.write.parquet(f"{path}/known/documents.parquet")
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((i, held_out(i), len(w), sum(counts[x] > 0 for x in w), total,
                       round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w), 6)) for i, w in known)
    scored = queries.text_likelihoods(spark, f"{path}/known").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.round("base_score", 6))
    assert sorted(map(tuple, scored.collect())) == expected
