"""Categorical on-time model jobs: encodings, splits, CSV round trips, training and scoring."""

from __future__ import annotations

import json
import logging
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab import tables
from flightlab.models import categorical as cat
from flightlab.models import logistic as lg
from flightlab.models import network as nw
from flightlab.operators import filters as flt
from flightlab.session import cut_lineage, scratch_path
from flightlab.sources import csvfiles
from flightlab.sources.requests import json_record_scan as scan_requests
from flightlab.sources.sinks import write_csv, write_json_document

log = logging.getLogger(__name__)

SPLIT_SEED = 42
MISSING_INPUT = "missing input"

FEATURES_AND_LABEL_SQL = """
SELECT flight_id, dep_delay, taxi_out, distance, carrier, origin, dest,
       CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS label
FROM flights WHERE cancelled = 0 AND diverted = 0
"""
VOCABULARY_INDEX_SQL = ("SELECT carrier, CAST(coalesce(list_position(['" + "', '".join(cat.CARRIER_VOCAB)
                        + "'], carrier) - 1, -1) AS INTEGER) AS carrier_index FROM (SELECT DISTINCT carrier FROM flights)")
ONE_HOT_SQL = ("SELECT carrier, list_transform(range(15), lambda i: CASE WHEN i = coalesce(list_position(['"
               + "', '".join(cat.CARRIER_VOCAB) + "'], carrier) - 1, -1) THEN 1.0 ELSE 0.0 END) AS vector "
               "FROM (SELECT DISTINCT carrier FROM flights)")
HASH_BUCKET_SQL = """
SELECT 'origin' AS feature, origin AS code, CAST(('0x' || substr(md5(origin), 1, 8))::UBIGINT % 1000 AS INTEGER) AS bucket
FROM (SELECT DISTINCT origin FROM flights)
UNION ALL
SELECT 'dest', dest, CAST(('0x' || substr(md5(dest), 1, 8))::UBIGINT % 100 AS INTEGER)
FROM (SELECT DISTINCT dest FROM flights)
"""
EMBEDDING_LOOKUP_SQL = f"""
WITH m AS ({FEATURES_AND_LABEL_SQL}),
k AS (SELECT m.*, coalesce(list_position(['{"', '".join(cat.CARRIER_VOCAB)}'], carrier) - 1, -1) AS carrier_index,
             CAST(('0x' || substr(md5(origin), 1, 8))::UBIGINT % 1000 AS INTEGER) AS origin_bucket,
             CAST(('0x' || substr(md5(dest), 1, 8))::UBIGINT % 100 AS INTEGER) AS dest_bucket FROM m),
ct AS ({cat.example_embeddings_sql(0, 15, 'carrier_index')}),
ot AS ({cat.example_embeddings_sql(1, 1000, 'origin_bucket')}),
dt AS ({cat.example_embeddings_sql(2, 100, 'dest_bucket')})
SELECT k.flight_id, coalesce(ct.emb, [0.0, 0.0, 0.0]) AS carrier_emb, ot.emb AS origin_emb, dt.emb AS dest_emb,
       k.dep_delay, k.taxi_out, k.distance
FROM k LEFT JOIN ct USING (carrier_index) LEFT JOIN ot USING (origin_bucket) LEFT JOIN dt USING (dest_bucket)
"""
DENSE_FEATURES_SQL = f"""
SELECT flight_id, list_concat(carrier_emb, [dep_delay], dest_emb, [distance], origin_emb, [taxi_out]) AS dense
FROM ({EMBEDDING_LOOKUP_SQL}) WHERE dep_delay IS NOT NULL AND taxi_out IS NOT NULL AND distance IS NOT NULL
"""


def _model_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cat.model_rows(tables.flights(spark, sf_dir))


def features_and_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _model_rows(spark, sf_dir)


def vocabulary_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    carriers = tables.flights(spark, sf_dir).select("carrier").distinct()
    return carriers.select("carrier", cat.carrier_index("carrier").alias("carrier_index"))


def hash_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct origin and destination codes with their buckets, from one pass over flights."""
    f = tables.flights(spark, sf_dir)
    codes = f.select(F.inline(F.array(
        F.struct(F.lit("origin").alias("feature"), F.col("origin").alias("code")),
        F.struct(F.lit("dest").alias("feature"), F.col("dest").alias("code"))))).distinct()
    buckets = F.when(F.col("feature") == "origin", cat.hash_bucket("code", cat.ORIGIN_BUCKETS)) \
        .otherwise(cat.hash_bucket("code", cat.DEST_BUCKETS))
    return codes.select("feature", "code", buckets.alias("bucket"))


def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    carriers = tables.flights(spark, sf_dir).select("carrier").distinct()
    return carriers.select("carrier", cat.one_hot(cat.carrier_index("carrier")).alias("vector"))


def embedding_lookup(spark: SparkSession, sf_dir: str,
                     embeddings: cat.EmbeddingTables | None = None) -> DataFrame:
    looked = cat.embedding_lookup(_model_rows(spark, sf_dir), embeddings or cat.example_embeddings())
    return looked.select("flight_id", "carrier_emb", "origin_emb", "dest_emb")


def dense_features(spark: SparkSession, sf_dir: str,
                   embeddings: cat.EmbeddingTables | None = None) -> DataFrame:
    looked = cat.embedding_lookup(_model_rows(spark, sf_dir), embeddings or cat.example_embeddings())
    return cat.dense_features(looked).select("flight_id", "dense")


def train_val_test_split(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED,
                         out_path: str | None = None) -> DataFrame:
    """Every flight row with its split; written as one headered CSV folder per split."""
    split = flt.assign_split(tables.flights(spark, sf_dir), seed).select("flight_id", "split")
    write_csv(split, out_path or scratch_path(spark, "splits"), partition_by=["split"])
    return split


def _model_rows_with_split(spark, sf_dir, seed=SPLIT_SEED) -> DataFrame:
    return flt.assign_split(_model_rows(spark, sf_dir), seed)


def write_model_csv(rows_with_split: DataFrame, path: str) -> str:
    """Model rows as headered CSV, one folder per split (split=<name>), upper-case columns."""
    out = rows_with_split.select(
        F.col("label").alias("ONTIME"), F.col("dep_delay").alias("DEP_DELAY"),
        F.col("taxi_out").alias("TAXI_OUT"), F.col("distance").alias("DISTANCE"),
        F.col("carrier").alias("CARRIER"), F.col("origin").alias("ORIGIN"), F.col("dest").alias("DEST"),
        "split")
    return write_csv(out, path, partition_by=["split"])


def csv_sink(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Export the model rows of each split and return every file read back with its split."""
    out_path = out_path or scratch_path(spark, "model-csv")
    write_model_csv(_model_rows_with_split(spark, sf_dir), out_path)
    back = csvfiles.read_model_csv(spark, out_path)
    return back.select("split", "ontime", "dep_delay", "taxi_out", "distance", "carrier", "origin", "dest")


def csv_dataset_scan(spark: SparkSession, sf_dir: str, split: str = "train",
                     out_path: str | None = None) -> DataFrame:
    """Write the model CSV files, then read one split back by path pattern with inferred types."""
    out_path = out_path or scratch_path(spark, "model-csv")
    write_model_csv(_model_rows_with_split(spark, sf_dir), out_path)
    back = csvfiles.read_model_csv(spark, f"{out_path}/split={split}/*.csv")
    return back.select("ontime", "dep_delay", "taxi_out", "distance", "carrier", "origin", "dest")


def shuffled_batches(spark: SparkSession, sf_dir: str, seed: int = 42, batch: int = 64, epochs: int = 3,
                     rows_per_shard: int = 1_000_000) -> DataFrame:
    """Per epoch, every training example once, in shuffled batches of at most ``batch`` rows.

    Examples are spread over shards by a seeded hash of their flight and numbered within a shard in
    flight order, so ``row_no`` and the batches depend on the data and the seed alone, not on how
    Spark partitions them.  Inside each (epoch, shard) the rows are ordered by a seeded hash, and no
    task holds more than one shard.
    """
    train = _model_rows_with_split(spark, sf_dir).where(F.col("split") == "train").select("flight_id")
    shards = max(8, math.ceil(train.count() / rows_per_shard))
    sharded = train.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "flight_id"), F.lit(shards)))
    number = F.row_number().over(Window.partitionBy("shard").orderBy("flight_id"))
    numbered = sharded.withColumn("row_no", F.col("shard") * F.lit(1 << 32) + number)
    per_epoch = numbered.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    w = Window.partitionBy("epoch", "shard").orderBy(F.xxhash64(F.lit(seed), "epoch", "row_no"), "row_no")
    ranked = per_epoch.withColumn("_rn", F.row_number().over(w))
    batch_id = F.col("shard") * F.lit(1 << 32) + F.floor((F.col("_rn") - 1) / F.lit(batch))
    return ranked.select(F.col("epoch").cast("int"), batch_id.cast("long").alias("batch"), "flight_id", "row_no")


def linear_categorical_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One sigmoid unit over one-hot carrier, origin and destination buckets plus the numerics.

    Fitted with MLlib logistic regression on sparse vectors; returns one row per
    weight (block, slot, weight), the intercept included.
    """
    rows = cat.with_category_keys(_model_rows(spark, sf_dir)).where(
        F.col("dep_delay").isNotNull() & F.col("taxi_out").isNotNull() & F.col("distance").isNotNull())
    n_carrier = len(cat.CARRIER_VOCAB)
    rows = rows.withColumn("carrier_slot", F.when(F.col("carrier_index") >= 0, F.col("carrier_index"))
                           .otherwise(F.lit(n_carrier)).cast("double"))
    rows = rows.withColumns({"origin_slot": F.col("origin_bucket").cast("double"),
                             "dest_slot": F.col("dest_bucket").cast("double")})
    # Encoders are fitted on the full index ranges, not on the data, so sizes are fixed.
    carrier_enc = OneHotEncoder(inputCols=["carrier_slot"], outputCols=["carrier_vec"], dropLast=True) \
        .fit(spark.range(n_carrier + 1).select(F.col("id").cast("double").alias("carrier_slot")))
    bucket_enc = OneHotEncoder(inputCols=["origin_slot", "dest_slot"], outputCols=["origin_vec", "dest_vec"],
                               dropLast=False).fit(
        spark.range(cat.ORIGIN_BUCKETS).select(F.col("id").cast("double").alias("origin_slot"),
                                               F.pmod("id", F.lit(cat.DEST_BUCKETS)).cast("double").alias("dest_slot")))
    assembled = VectorAssembler(inputCols=["carrier_vec", "origin_vec", "dest_vec", "dep_delay", "taxi_out",
                                           "distance"], outputCol="features").transform(
        bucket_enc.transform(carrier_enc.transform(rows)))
    data = cut_lineage(assembled.select(F.col("label").cast("double").alias("label"), "features"))
    model = LogisticRegression(maxIter=100, regParam=0.0, fitIntercept=True, standardization=True).fit(data)
    coef = model.coefficients.toArray()
    names = ([("carrier", i) for i in range(n_carrier)] + [("origin", i) for i in range(cat.ORIGIN_BUCKETS)]
             + [("dest", i) for i in range(cat.DEST_BUCKETS)] + [("dep_delay", 0), ("taxi_out", 0), ("distance", 0)])
    out = [("intercept", 0, float(model.intercept))] + [(b, i, float(w)) for (b, i), w in zip(names, coef)]
    return spark.createDataFrame(out, "block string, slot int, weight double")


def _split_frames(spark: SparkSession, csv_path: str) -> tuple[DataFrame, DataFrame]:
    def split(name):
        rows = csvfiles.read_model_csv(spark, f"{csv_path}/split={name}/*.csv")
        rows = cat.with_category_keys(rows.withColumnRenamed("ontime", "label"))
        rows = rows.where(F.col("dep_delay").isNotNull() & F.col("taxi_out").isNotNull()
                          & F.col("distance").isNotNull() & F.col("label").isNotNull())
        return rows.withColumn("row_key", F.monotonically_increasing_id())
    return split("train"), cut_lineage(split("validation"))


def _config(develop: bool, n_train: int | None = None, epochs: int | None = None) -> nw.TrainConfig:
    if develop:
        return nw.TrainConfig(epochs=2, steps_per_epoch=3)
    if n_train is not None:
        return nw.TrainConfig(epochs=epochs or 10, steps_per_epoch=None)
    return nw.TrainConfig()


HISTORY_SCHEMA = ("epoch int, loss double, accuracy double, rmse double, val_loss double, "
                  "val_accuracy double, val_rmse double")


def _history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    cols = ["epoch", "loss", "accuracy", "rmse", "val_loss", "val_accuracy", "val_rmse"]
    return spark.createDataFrame([tuple(h[c] for c in cols) for h in history], HISTORY_SCHEMA)


def run_training(spark: SparkSession, sf_dir: str, simple: bool, develop: bool, out_path: str,
                 epochs: int | None = None, full_budget: bool = False):
    """Split, export CSV, read the splits back, train with early stopping, save model and history."""
    write_model_csv(_model_rows_with_split(spark, sf_dir), out_path + "/csv")
    train, validation = _split_frames(spark, out_path + "/csv")
    spec = nw.NetworkSpec(hidden=() if simple else (64, 8))
    if develop:
        cfg = _config(True)
    elif full_budget:
        cfg = nw.TrainConfig()
        if train.count() > cfg.steps_per_epoch * cfg.batch_size:
            cfg.steps_per_epoch = None
    else:
        cfg = _config(False, train.count(), epochs)
    net, history = nw.train_network(train, validation, spec, cfg, log)
    nw.save_network(spark, net, out_path + "/model")
    write_json_document(spark, history_document(history), out_path + "/history")
    return net, history


def history_document(history: list[dict]) -> dict:
    keys = ["loss", "accuracy", "rmse", "val_loss", "val_accuracy", "val_rmse"]
    return {k: [h[k] for h in history] for k in keys}


_RUNS: dict[tuple, tuple[nw.Network, list[dict]]] = {}


def shared_training(spark: SparkSession, sf_dir: str, simple: bool, develop: bool, out_path: str) -> list[dict]:
    """The history of a training run, which is made once per application as long as the flights' files stay the same.

    Without ``develop`` an epoch has the full number of steps, or more if the training split needs
    them.  The model and the history are saved below ``out_path`` each time.
    """
    files = tables.flights(spark, sf_dir).select(F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
    key = (spark.sparkContext.applicationId, sf_dir, simple, develop, files.agg(F.bit_xor("file")).first()[0])
    if key in _RUNS:
        net, history = _RUNS[key]
        nw.save_network(spark, net, out_path + "/model")
        write_json_document(spark, history_document(history), out_path + "/history")
    else:
        _RUNS[key] = run_training(spark, sf_dir, simple, develop, out_path, full_budget=True)
    return _RUNS[key][1]


def training_history(spark: SparkSession, sf_dir: str, simple: bool = True, develop: bool = True,
                     out_path: str | None = None) -> DataFrame:
    return _history_frame(spark, shared_training(spark, sf_dir, simple, develop, out_path or scratch_path(spark, "training")))


def training_stop(spark: SparkSession, sf_dir: str, simple: bool = True, develop: bool = True,
                  patience: int = 3) -> DataFrame:
    """Where a training run's recorded history says to stop: (best_epoch, stop_epoch) by validation loss."""
    return nw.early_stopping(training_history(spark, sf_dir, simple, develop), patience=patience)


def deep_fit(spark: SparkSession, sf_dir: str, epochs: int = 3, out_path: str | None = None) -> DataFrame:
    """Train the 12-64-8-1 network, one pass over the training split per epoch; returns the history."""
    _net, history = run_training(spark, sf_dir, simple=False, develop=False,
                                 out_path=out_path or scratch_path(spark, "deep-fit"), epochs=epochs)
    return _history_frame(spark, history)


def score_requests(spark: SparkSession, requests: DataFrame, net: nw.Network,
                   rejects_path: str | None = None) -> DataFrame:
    """(request_id, p, reason) for parsed requests; bodies that are not JSON objects are reported."""
    good, bad = scan_requests(requests)
    if rejects_path:
        bad.write.mode("overwrite").json(rejects_path)
    keyed = cat.with_category_keys(good)
    p = nw.score_column(net)
    complete = F.col("dep_delay").isNotNull() & F.col("taxi_out").isNotNull() & F.col("distance").isNotNull()
    return keyed.select("request_id", F.when(complete, p).alias("p"),
                        F.when(~complete, F.lit(MISSING_INPUT)).alias("reason"))


def example_network(seed: int = 7) -> nw.Network:
    """A fixed deep network (parameters from a seed) used where a job scores with given parameters."""
    net = nw.Network.initial(nw.NetworkSpec(), seed)
    net.num_mean = np.array([10.0, 800.0, 16.0])
    net.num_std = np.array([35.0, 550.0, 8.0])
    return net


def batch_score(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the given model, load it back and score every request in the table."""
    model_path = model_path or scratch_path(spark, "categorical-model")
    nw.save_network(spark, example_network(), model_path)
    net = nw.load_network(spark, model_path)
    return score_requests(spark, tables.read_table(spark, sf_dir, "score_requests"), net,
                          rejects_path=model_path + "-rejects")


def json_record_scan(spark: SparkSession, sf_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed requests; bodies that are no JSON object are written to ``rejects_path`` with a reason."""
    good, bad = scan_requests(tables.read_table(spark, sf_dir, "score_requests"))
    bad.write.json(rejects_path or scratch_path(spark, "request-rejects"))
    return good


def categorical_model_train(spark: SparkSession, sf_dir: str, simple: bool = False,
                            out_path: str | None = None) -> DataFrame:
    """Whole job: split, export, train with early stopping, save, then score the requests."""
    out_path = out_path or scratch_path(spark, "categorical-job")
    net, history = run_training(spark, sf_dir, simple, develop=False, out_path=out_path, epochs=10)
    loaded = nw.load_network(spark, out_path + "/model")
    scored = score_requests(spark, tables.read_table(spark, sf_dir, "score_requests"), loaded,
                            rejects_path=out_path + "/rejects")
    scored.write.mode("overwrite").parquet(out_path + "/scores")
    log.info("categorical model trained for %s epochs", len(history))
    return spark.read.parquet(out_path + "/scores")


def metrics_json_sink(spark: SparkSession, sf_dir: str, out_path: str | None = None, develop: bool = True) -> DataFrame:
    """Write the evaluation figures and a training history as JSON documents; return both texts."""
    out_path = out_path or scratch_path(spark, "metrics")
    holdout = lg.predict_probability(
        lg.labeled_features(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir), "holdout"))
    evaluation = lg.threshold_evaluation(holdout).first().asDict()
    history = shared_training(spark, sf_dir, simple=True, develop=develop, out_path=out_path + "/run")
    docs = {"evaluation": evaluation, "history": history_document(history)}
    for name, doc in docs.items():
        write_json_document(spark, doc, f"{out_path}/{name}")
    return spark.createDataFrame([(k, json.dumps(v, sort_keys=True)) for k, v in docs.items()],
                                 "name string, json string")


def learning_curves(spark: SparkSession, sf_dir: str, simple: bool = True, develop: bool = True) -> DataFrame:
    """A training run's history in long form: (epoch, metric, split, value) for train-vs-validation charts."""
    history = training_history(spark, sf_dir, simple, develop)
    items = [F.struct(F.lit(m).alias("metric"), F.lit(split).alias("split"), F.col(col).alias("value"))
             for m in ["loss", "accuracy", "rmse"]
             for split, col in [("train", m), ("validation", f"val_{m}")]]
    return history.select("epoch", F.inline(F.array(*items)))
