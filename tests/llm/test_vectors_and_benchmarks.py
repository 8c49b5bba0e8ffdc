"""Hard negatives, whitening and benchmark removal against brute force, with odd rows."""

from __future__ import annotations

import itertools
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlab.llm import decontaminate, hardnegatives, whitening
from flightlab.llm.vectors import usable_vectors
from flightlab.session import ship_package

# Made-up vectors that no operator can use: null, with missing or endless components, and too short.
UNUSABLE = [(900, 1, None), (901, 1, [None, 1.0, 2.0, 3.0]), (902, 1, [float("nan"), 1.0, 2.0, 3.0]),
            (903, 1, [float("inf"), 1.0, 2.0, 3.0]), (904, 1, [1.0]), (905, 1, []), (906, None, [1.0, 1.0, 1.0, 1.0])]
SCHEMA = "vec_id long, label int, embedding array<double>"


@pytest.mark.parametrize("width,bits", [(2, 3), (3, 2), (4, 1)])
def test_neighbours_on_the_curve_are_neighbouring_cells(width, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=width)))
    keys = hardnegatives.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_equal_brute_force(spark):
    ship_package(spark)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (400, 4)).astype(float)
    vectors[200:260] = vectors[200]
    rows = [(int(i % 350), int(label), v.tolist()) for i, (label, v) in enumerate(zip(rng.integers(0, 3, 400), vectors))]
    table = spark.createDataFrame(rows + UNUSABLE, SCHEMA).withColumn("row", F.lit("n")).withColumn("block", F.lit(None))
    expected = []
    for a, (anchor, label, v) in enumerate(rows):
        if anchor % 10:
            continue
        scores = (vectors @ np.array(v)).astype(int).tolist()
        ranked = sorted((i for i in range(400) if i != a), key=lambda i: (-scores[i], rows[i][0]))
        for p in [i for i in ranked if rows[i][1] == label][:5]:
            near = [i for i in ranked if rows[i][1] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            expected += [(anchor, rows[p][0], r + 1, rows[i][0], scores[p], scores[i]) for r, i in enumerate(near)]
    found = hardnegatives.mine(table, F.col("vec_id") % 10 == 0, block_rows=50, chunk_rows=16)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hardnegatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_zone_maps_spare_blocks_out_of_reach(spark):
    import pyarrow as pa
    anchors = pa.table({"label": [1], "vector": [[1.0, -1.0]], "least": [[500.0]], "most": [[900.0]]})
    zones = pa.table({"low_label": [2, 2, 1, 2], "high_label": [2, 2, 1, 3], "low": [[0.0, 0.0], [4.0, -3.0], [4.0, -3.0], [10.0, 0.0]],
                      "high": [[4.0, 9.0], [5.0, -1.0], [5.0, -1.0], [11.0, 0.5]]})
    assert hardnegatives.needed_blocks(anchors, zones, same_label=False)[1].tolist() == [1]
    assert hardnegatives.needed_blocks(anchors, zones, same_label=True)[1].tolist() == [2]


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    ship_package(spark)
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(size=(300, 12)) * np.arange(12, 0, -1) * 20 + 5)
    table = spark.createDataFrame([(r.tolist(),) for r in rows], "x array<double>").repartition(5)
    model = whitening.fit(table, "x")
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and model.n == 300 and (model.sums == rows.sum(axis=0)).all()
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and model.identity_error(table, "x") < 1e-12
    whitened = np.array([r[0] for r in table.select(model.transform(F.col("x"))).collect()])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-12)


def test_whitening_of_equal_and_missing_variances(spark):
    ship_package(spark)
    corners = [[float(x) for x in row] for row in np.vstack([np.eye(6), -np.eye(6)]) * 8]
    model = whitening.fit(spark.createDataFrame([(c,) for c in corners], "x array<double>"), "x")
    assert np.allclose(model.variances, 64 / 6) and np.allclose(model.components.T @ model.components, np.eye(4))
    line = spark.createDataFrame([([1.0 * i, 2.0 * i, 0.0],) for i in range(9)], "x array<double>")
    assert len(whitening.fit(line, "x").variances) == 1
    assert len(whitening.fit(line.limit(1), "x").variances) == len(whitening.fit(line.limit(0), "x").variances) == 0
    assert usable_vectors(spark.createDataFrame(UNUSABLE[:4] + UNUSABLE[6:], SCHEMA), F.col("embedding")).count() == 1


def words_of(text):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


# Made up for the test: one ordinary item, two short ones, a copy, and items without words or id.
ITEMS = [(1, "What is the first of all the rivers that you can see from here?"), (2, "Élan vital!"), (3, "élan-VITAL"), (4, "..."), (5, None),
         (None, "nobody knows")]
TEXTS = [None, "", "...", "He asked: What is the first of all the rivers that you can see from here? Nobody said.", "Élan vital; elan vital.",
         "what is the first of all the rivers that you cannot see from here", "Nobody knows, nobody knows.", "clean text " * 20_000, "clean", "clean",
         "is the first of all the rivers that you can, is the first of all the rivers that you can"]


@pytest.mark.parametrize("set_rows", [500_000, 2])
def test_benchmark_windows_equal_brute_force(spark, set_rows):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    # The extra columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(i % 9 or None, t, "a", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string, n_words int")
    windows = {}
    for item, text in ITEMS:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).update([str(item)] if item else [])
    expected = []
    for i, text in enumerate(TEXTS):
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit.update(range(at + 1, at + n + 1))
                    found |= windows[tuple(words[at:at + n])]
        expected.append((i % 9 or 0, len(words), sorted(hit), sorted(found)))
    result = decontaminate.find_items(docs, items, set_rows=set_rows)
    assert result.columns == ["doc_id", "text", "digest", "n_words", "hit_words", "found_items"]
    assert sorted((r["doc_id"] or 0, r["n_words"], r["hit_words"], r["found_items"]) for r in result.collect()) == sorted(expected)
    assert decontaminate.find_items(docs, items.limit(0)).where("size(hit_words) = 0").count() == len(TEXTS)
    assert decontaminate.find_items(docs.limit(0), items).count() == 0


def test_benchmark_words_are_cut_out(spark):
    items = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    texts = ["«Yes», Élan VITAL; he said, Élan vital: no more.", "Élan vital", "All clean.  ", "", None]
    found = decontaminate.find_items(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), items)
    kept = {r["doc_id"]: r["text"] for r in decontaminate.remove_items(found, most_percent=60).collect()}
    assert kept == {0: "«Yes», he said, no more.", 2: "All clean.  ", 3: "", 4: None}
