import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flightlab.models import categorical as cat
from flightlab.models import network as nw
from flightlab.plans import categorical as plan
from tests.conftest import as_multiset, assert_same_rows


def test_encodings(spark, sf_dir, duck):
    assert_same_rows(plan.features_and_label(spark, sf_dir), duck, plan.FEATURES_AND_LABEL_SQL)
    assert_same_rows(plan.vocabulary_index(spark, sf_dir), duck, plan.VOCABULARY_INDEX_SQL)
    assert_same_rows(plan.one_hot(spark, sf_dir), duck, plan.ONE_HOT_SQL)
    assert_same_rows(plan.hash_bucket(spark, sf_dir), duck, plan.HASH_BUCKET_SQL)


def test_vocabulary_examples(spark):
    df = spark.createDataFrame([("AA",), ("UA",), ("aa",), (" AA",), ("ZZ",)], "carrier string")
    got = {r[0]: r[1] for r in df.select("carrier", cat.carrier_index("carrier")).collect()}
    assert got == {"AA": 1, "UA": 14, "aa": -1, " AA": -1, "ZZ": -1}
    assert cat.python_hash_bucket("SAN", 1000) == df.sparkSession.range(1).select(
        cat.hash_bucket(F.lit("SAN"), 1000)).first()[0]


def test_embeddings_and_dense(spark, sf_dir, duck):
    assert_same_rows(plan.embedding_lookup(spark, sf_dir), duck,
                     "SELECT flight_id, carrier_emb, origin_emb, dest_emb FROM (" + plan.EMBEDDING_LOOKUP_SQL + ")")
    assert_same_rows(plan.dense_features(spark, sf_dir), duck, plan.DENSE_FEATURES_SQL)


def test_split_shares(spark, sf_dir):
    split = plan.train_val_test_split(spark, sf_dir)
    per_id = split.groupBy("flight_id").agg(F.countDistinct("split").alias("k"), F.first("split").alias("split"))
    assert per_id.where("k > 1").count() == 0
    n = per_id.count()
    counts = {r["split"]: r["count"] for r in per_id.groupBy("split").count().collect()}
    for name, share in [("train", 0.7), ("validation", 0.201), ("test", 0.099)]:
        assert abs(counts[name] - n * share) <= 4 * math.sqrt(n * share * (1 - share))


def test_csv_round_trip(spark, sf_dir):
    back = plan.csv_sink(spark, sf_dir)
    want = plan._model_rows_with_split(spark, sf_dir).select(
        "split", "label", "dep_delay", "taxi_out", "distance", "carrier", "origin", "dest")
    assert as_multiset(map(tuple, back.collect())) == as_multiset(map(tuple, want.collect()))
    train = plan.csv_dataset_scan(spark, sf_dir)
    assert dict(train.dtypes) == {"ontime": "int", "dep_delay": "double", "taxi_out": "double",
                                  "distance": "double", "carrier": "string", "origin": "string", "dest": "string"}
    assert train.count() == want.where("split = 'train'").count()


def test_shuffled_batches(spark, sf_dir):
    b = plan.shuffled_batches(spark, sf_dir, epochs=2)
    n = plan._model_rows_with_split(spark, sf_dir).where("split = 'train'").count()
    per_epoch = {r["epoch"]: r["count"] for r in b.groupBy("epoch").count().collect()}
    assert per_epoch == {1: n, 2: n}
    assert b.groupBy("epoch", "row_no").count().where("count > 1").count() == 0
    sizes = b.groupBy("epoch", "batch").count()
    assert sizes.agg(F.max("count")).first()[0] <= 64
    small = sizes.where("count < 64").withColumn("shard", F.shiftright("batch", 32))
    assert small.groupBy("epoch", "shard").count().where("count > 1").count() == 0
    e1 = [r["row_no"] for r in b.where("epoch = 1").orderBy("batch").limit(64).collect()]
    e2 = [r["row_no"] for r in b.where("epoch = 2").orderBy("batch").limit(64).collect()]
    assert sorted(e1) != sorted(e2) or e1 != e2


def test_batches_depend_on_the_seed_alone(spark, small_dir):
    def batches(partitions, seed=42):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            return sorted(map(tuple, plan.shuffled_batches(spark, small_dir, seed=seed).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert batches("3") == batches("7") != batches("7", seed=1)


def test_steps_of_the_shards_add_up():
    fixed = nw.TrainConfig(steps_per_epoch=3)
    assert sum(nw.shard_steps(i, 1000, 8, fixed) for i in range(8)) == 3
    whole = nw.TrainConfig(steps_per_epoch=None)
    assert [nw.shard_steps(0, rows, 8, whole) for rows in (1, 64, 65, 1000)] == [1, 1, 2, 16]


def _batch(rng, n):
    return {"carrier_index": rng.integers(-1, 15, n).astype(float),
            "origin_bucket": rng.integers(0, 1000, n).astype(float),
            "dest_bucket": rng.integers(0, 100, n).astype(float),
            "dep_delay": rng.normal(5, 20, n), "taxi_out": rng.normal(15, 5, n),
            "distance": rng.uniform(100, 2000, n)}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = nw.Network.initial(nw.NetworkSpec(), seed=3)
    assert net.n_parameters() == 4706
    net.num_mean = np.array([5.0, 1000.0, 15.0])
    net.num_std = np.array([20.0, 500.0, 5.0])
    batch = _batch(rng, 16)
    y = rng.integers(0, 2, 16).astype(float)
    grads, _ = net.gradients(batch, y)

    def loss(n):
        p = np.clip(n.predict(batch), 1e-12, 1 - 1e-12)
        return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))
    flat = net.flat()
    gflat = np.concatenate([grads[k].ravel() for k in net.names()])
    for i in rng.choice(len(flat), 40, replace=False):
        e = np.zeros_like(flat)
        e[i] = 1e-6
        num = (loss(net.with_flat(flat + e)) - loss(net.with_flat(flat - e))) / 2e-6
        assert abs(num - gflat[i]) < 1e-5 + 1e-3 * abs(num)


def test_training_history_develop(spark, sf_dir):
    hist = plan.training_history(spark, sf_dir, simple=True, develop=True).orderBy("epoch").collect()
    assert [r.epoch for r in hist] == [1, 2]
    for r in hist:
        assert r.loss >= 0 and r.val_loss >= 0 and math.isfinite(r.val_loss)
        assert 0 <= r.accuracy <= 1 and 0 <= r.val_rmse <= 1


def test_batch_score_matches_numpy(spark, sf_dir):
    got = {r["request_id"]: (r["p"], r["reason"]) for r in plan.batch_score(spark, sf_dir).collect()}
    records = plan.json_record_scan(spark, sf_dir).collect()
    net = plan.example_network()
    for r in records[:200]:
        p, reason = got[r["request_id"]]
        if r["dep_delay"] is None or r["taxi_out"] is None or r["distance"] is None:
            assert p is None and reason == plan.MISSING_INPUT
            continue
        ci = cat.CARRIER_VOCAB.index(r["carrier"]) if r["carrier"] in cat.CARRIER_VOCAB else -1
        batch = {"carrier_index": np.array([ci], float),
                 "origin_bucket": np.array([cat.python_hash_bucket(r["origin"], 1000)], float),
                 "dest_bucket": np.array([cat.python_hash_bucket(r["dest"], 100)], float),
                 "dep_delay": np.array([r["dep_delay"]]), "taxi_out": np.array([r["taxi_out"]]),
                 "distance": np.array([r["distance"]])}
        assert abs(net.predict(batch)[0] - p) < 1e-12 and reason is None


def test_json_record_scan_matches_python(spark, sf_dir):
    bodies = spark.read.parquet(f"{sf_dir}/score_requests.parquet").select("request_id", "body").collect()
    got = as_multiset(map(tuple, plan.json_record_scan(spark, sf_dir).collect()))

    def num(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str):
            try:
                return float(v.strip()) if v.strip() and v.strip().lower() not in ("nan", "inf", "-inf", "infinity") else None
            except ValueError:
                return None
        return None
    want = []
    for r in bodies:
        try:
            obj = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        text = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("CARRIER", "ORIGIN", "DEST")]
        want.append((r["request_id"], num(obj.get("DEP_DELAY")), num(obj.get("TAXI_OUT")),
                     num(obj.get("DISTANCE")), *text))
    assert got == as_multiset(want)


def test_metrics_documents(spark, sf_dir):
    docs = {r["name"]: json.loads(r["json"]) for r in plan.metrics_json_sink(spark, sf_dir).collect()}
    assert set(docs["evaluation"]) == {"total_cancel", "correct_cancel", "total_noncancel", "correct_noncancel"}
    assert len(docs["history"]["val_loss"]) == 2


def test_score_column_handles_missing(spark):
    net = plan.example_network()
    df = spark.createDataFrame(pd.DataFrame({"carrier_index": [1, -1], "origin_bucket": [3, 4], "dest_bucket": [5, 6],
                                             "dep_delay": [1.0, None], "taxi_out": [2.0, 3.0],
                                             "distance": [300.0, 400.0]}))
    got = [r[0] for r in df.select(nw.score_column(net)).collect()]
    assert got[0] is not None and got[1] is None


def test_learning_curves_long_form(spark, sf_dir):
    rows = plan.learning_curves(spark, sf_dir).collect()
    assert len(rows) == 2 * 3 * 2
    assert {(r.metric, r.split) for r in rows} == {(m, s) for m in ("loss", "accuracy", "rmse")
                                                  for s in ("train", "validation")}


def test_early_stopping_on_a_history(spark):
    # made-up validation losses: best at epoch 1, then three epochs without improvement
    hist = spark.createDataFrame([(1, 0.144), (2, 0.150), (3, 0.147), (4, 0.149), (5, 0.140)],
                                 "epoch int, val_loss double")
    row = nw.early_stopping(hist).first()
    assert (row.best_epoch, row.stop_epoch) == (1, 4)
    runs = spark.createDataFrame([("a", 1, 0.3), ("a", 2, 0.2), ("b", 1, 0.5), ("b", 2, 0.6), ("b", 3, 0.7),
                                  ("b", 4, 0.8)], "run string, epoch int, val_loss double")
    got = {r.run: (r.best_epoch, r.stop_epoch) for r in nw.early_stopping(runs, run="run").collect()}
    assert got == {"a": (2, 2), "b": (1, 4)}


def test_training_stop_matches_its_history(spark, sf_dir):
    hist = plan.training_history(spark, sf_dir).collect()
    losses = {r.epoch: r.val_loss for r in hist}
    best = min(losses, key=lambda e: (losses[e], e))
    row = nw.early_stopping(spark.createDataFrame([(e, v) for e, v in losses.items()],
                                                  "epoch int, val_loss double")).first()
    assert (row.best_epoch, row.stop_epoch) == (best, max(losses))
    got = plan.training_stop(spark, sf_dir).collect()
    assert len(got) == 1 and 1 <= got[0].best_epoch <= got[0].stop_epoch == max(losses)


def test_csv_sink_keeps_awkward_text(spark, tmp_path):
    # made-up model rows with commas, quotes, padding and empty text in the code columns
    rows = spark.createDataFrame(
        [(1, 1.0, 2.0, 3.0, "A,A", ' "x" ', "", 1, "train"), (2, None, 2.0, 3.0, " AA", None, "B", 0, "test")],
        "flight_id long, dep_delay double, taxi_out double, distance double, carrier string, origin string, "
        "dest string, label int, split string")
    path = str(tmp_path / "csv")
    plan.write_model_csv(rows, path)
    from flightlab.sources import csvfiles
    back = csvfiles.read_model_csv(spark, path)
    got = sorted((r.split, r.ontime, r.dep_delay, r.carrier, r.origin, r.dest) for r in back.collect())
    assert got == [("test", 0, None, " AA", None, "B"), ("train", 1, 1.0, "A,A", ' "x" ', "")]


def _base_rate(spark, sf_dir):
    rows = plan._model_rows(spark, sf_dir)
    share = rows.agg(F.avg("label")).first()[0]
    return max(share, 1 - share)


def test_linear_categorical_fit_beats_base_rate_on_held_out_rows(spark, sf_dir):
    w = {(r.block, r.slot): r.weight for r in plan.linear_categorical_fit(spark, sf_dir).collect()}
    assert len(w) == 1 + 15 + 1000 + 100 + 3 and all(math.isfinite(v) for v in w.values())
    held = cat.with_category_keys(plan._model_rows_with_split(spark, sf_dir).where("split = 'validation'")) \
        .where("dep_delay IS NOT NULL AND taxi_out IS NOT NULL AND distance IS NOT NULL").collect()
    hits = 0
    for r in held:
        z = w[("intercept", 0)] + w[("origin", r.origin_bucket)] + w[("dest", r.dest_bucket)]
        z += w[("carrier", r.carrier_index)] if r.carrier_index >= 0 else 0.0
        z += w[("dep_delay", 0)] * r.dep_delay + w[("taxi_out", 0)] * r.taxi_out + w[("distance", 0)] * r.distance
        hits += int((1 / (1 + math.exp(-z)) > 0.5) == (r.label == 1))
    assert hits / len(held) > _base_rate(spark, sf_dir)


def test_deep_fit_learns(spark, sf_dir):
    hist = plan.deep_fit(spark, sf_dir, epochs=2).orderBy("epoch").collect()
    assert [h.epoch for h in hist] == [1, 2]
    assert all(math.isfinite(h.val_loss) for h in hist)
    assert hist[-1].val_accuracy > _base_rate(spark, sf_dir)


def test_categorical_job_scores_every_parsed_request(spark, sf_dir):
    scored = plan.categorical_model_train(spark, sf_dir).collect()
    parsed = plan.json_record_scan(spark, sf_dir).count()
    assert len(scored) == parsed
    for r in scored:
        assert (r.p is None and r.reason == plan.MISSING_INPUT) or (0.0 < r.p < 1.0 and r.reason is None)
