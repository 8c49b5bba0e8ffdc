"""A small feed-forward on-time network with trainable embeddings, trained data-parallel on Spark.

Model: carrier, origin bucket and destination bucket each map to a 3-value
embedding; with the three numeric inputs they form 12 values (sorted feature
order: carrier_emb, dep_delay, dest_emb, distance, origin_emb, taxi_out),
followed by ReLU hidden layers (64 and 8 for the deep model, none for the
linear one) and one sigmoid output.  Numeric inputs are standardised inside
the model with a mean and deviation stored in it.

Training (parameter averaging): the training rows are cut into a fixed number
of shards by a hash of a row key.  Each epoch the current parameters travel to
the executors in the task closure, every shard runs mini-batch Adam on its own
rows in ``applyInPandas``, and the driver averages the shard parameters by row
count.  Only parameters (a few thousand numbers per shard) reach the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.models.categorical import (BUCKET_HASH, CARRIER_VOCAB, DEST_BUCKETS, EMBEDDING_DIM,
                                          ORIGIN_BUCKETS)

INPUT_COLUMNS = ["carrier_index", "origin_bucket", "dest_bucket", "dep_delay", "taxi_out", "distance"]


@dataclass
class NetworkSpec:
    hidden: tuple = (64, 8)
    emb_dim: int = EMBEDDING_DIM
    n_carrier: int = len(CARRIER_VOCAB)
    n_origin: int = ORIGIN_BUCKETS
    n_dest: int = DEST_BUCKETS

    @property
    def layer_sizes(self) -> list[int]:
        return [3 * self.emb_dim + 3, *self.hidden, 1]


@dataclass
class Network:
    spec: NetworkSpec
    params: dict = field(default_factory=dict)
    num_mean: np.ndarray = field(default_factory=lambda: np.zeros(3))
    num_std: np.ndarray = field(default_factory=lambda: np.ones(3))

    # -- parameters -------------------------------------------------------
    @staticmethod
    def initial(spec: NetworkSpec, seed: int = 42) -> "Network":
        rng = np.random.default_rng(seed)
        p = {"carrier_emb": rng.normal(0, 0.05, (spec.n_carrier, spec.emb_dim)),
             "origin_emb": rng.normal(0, 0.05, (spec.n_origin, spec.emb_dim)),
             "dest_emb": rng.normal(0, 0.05, (spec.n_dest, spec.emb_dim))}
        sizes = spec.layer_sizes
        for i in range(len(sizes) - 1):
            p[f"W{i}"] = rng.normal(0, math.sqrt(2.0 / sizes[i]), (sizes[i], sizes[i + 1]))
            p[f"b{i}"] = np.zeros(sizes[i + 1])
        return Network(spec, p)

    def names(self) -> list[str]:
        return sorted(self.params)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.params[k].ravel() for k in self.names()])

    def unflat(self, vec: np.ndarray) -> dict:
        out, i = {}, 0
        for k in self.names():
            shape = self.params[k].shape
            n = int(np.prod(shape))
            out[k] = np.asarray(vec[i:i + n], dtype=float).reshape(shape)
            i += n
        return out

    def with_flat(self, vec: np.ndarray) -> "Network":
        return Network(self.spec, self.unflat(vec), self.num_mean.copy(), self.num_std.copy())

    def n_parameters(self) -> int:
        return int(sum(v.size for v in self.params.values()))

    # -- forward and backward --------------------------------------------
    def _inputs(self, batch: dict) -> tuple[np.ndarray, dict]:
        p = self.params
        ci = batch["carrier_index"].astype(int)
        known = (ci >= 0) & (ci < self.spec.n_carrier)
        ce = np.where(known[:, None], p["carrier_emb"][np.clip(ci, 0, self.spec.n_carrier - 1)], 0.0)
        oe = p["origin_emb"][batch["origin_bucket"].astype(int)]
        de = p["dest_emb"][batch["dest_bucket"].astype(int)]
        num = (np.stack([batch["dep_delay"], batch["distance"], batch["taxi_out"]], axis=1)
               - self.num_mean) / self.num_std
        x = np.concatenate([ce, num[:, 0:1], de, num[:, 1:2], oe, num[:, 2:3]], axis=1)
        return x, {"ci": ci, "known": known}

    def forward(self, batch: dict) -> tuple[np.ndarray, list]:
        x, extra = self._inputs(batch)
        acts = [x]
        n_layers = len(self.spec.layer_sizes) - 1
        h = x
        for i in range(n_layers):
            z = h @ self.params[f"W{i}"] + self.params[f"b{i}"]
            h = np.maximum(z, 0.0) if i < n_layers - 1 else z
            acts.append(h)
        logit = h[:, 0]
        prob = 1.0 / (1.0 + np.exp(-np.clip(logit, -60, 60)))
        return prob, [acts, extra]

    def predict(self, batch: dict) -> np.ndarray:
        return self.forward(batch)[0]

    def gradients(self, batch: dict, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean binary cross-entropy, and the probabilities."""
        prob, (acts, extra) = self.forward(batch)
        n = len(label)
        grads = {}
        delta = ((prob - label) / n)[:, None]
        n_layers = len(self.spec.layer_sizes) - 1
        for i in reversed(range(n_layers)):
            h_in = acts[i]
            grads[f"W{i}"] = h_in.T @ delta
            grads[f"b{i}"] = delta.sum(axis=0)
            delta = delta @ self.params[f"W{i}"].T
            if i > 0:
                delta = delta * (acts[i] > 0)
        gx = delta   # gradient with respect to the 12 inputs
        d = self.spec.emb_dim
        gc = np.zeros_like(self.params["carrier_emb"])
        np.add.at(gc, np.clip(extra["ci"], 0, self.spec.n_carrier - 1),
                  gx[:, 0:d] * extra["known"][:, None])
        gd = np.zeros_like(self.params["dest_emb"])
        np.add.at(gd, batch["dest_bucket"].astype(int), gx[:, d + 1:2 * d + 1])
        go = np.zeros_like(self.params["origin_emb"])
        np.add.at(go, batch["origin_bucket"].astype(int), gx[:, 2 * d + 2:3 * d + 2])
        grads["carrier_emb"], grads["dest_emb"], grads["origin_emb"] = gc, gd, go
        return grads, prob

    # -- persistence -------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({
            "hidden": list(self.spec.hidden), "emb_dim": self.spec.emb_dim,
            "carrier_vocab": CARRIER_VOCAB, "origin_buckets": self.spec.n_origin,
            "dest_buckets": self.spec.n_dest, "bucket_hash": BUCKET_HASH,
            "num_mean": self.num_mean.tolist(), "num_std": self.num_std.tolist(),
            "params": {k: v.tolist() for k, v in self.params.items()}})

    @staticmethod
    def from_json(text: str) -> "Network":
        d = json.loads(text)
        if d["bucket_hash"] != BUCKET_HASH or d["carrier_vocab"] != CARRIER_VOCAB:
            raise ValueError("model was saved with another category encoding")
        spec = NetworkSpec(tuple(d["hidden"]), d["emb_dim"], len(d["carrier_vocab"]),
                           d["origin_buckets"], d["dest_buckets"])
        return Network(spec, {k: np.asarray(v, dtype=float) for k, v in d["params"].items()},
                       np.asarray(d["num_mean"]), np.asarray(d["num_std"]))


def save_network(spark: SparkSession, net: Network, path: str) -> str:
    spark.createDataFrame([(net.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def load_network(spark: SparkSession, path: str) -> Network:
    return Network.from_json(spark.read.text(path).first()["value"])


# -- Spark side -----------------------------------------------------------------

def batch_dict(pdf: pd.DataFrame) -> dict:
    return {c: pdf[c].to_numpy(dtype=float) for c in INPUT_COLUMNS}


def score_column(net: Network):
    """A pandas UDF giving the on-time probability of the six input columns (NULL when a numeric is missing)."""
    from flightlab.session import ship_package

    ship_package(SparkSession.getActiveSession())
    model_json = net.to_json()

    @F.pandas_udf("double")
    def score(carrier_index: pd.Series, origin_bucket: pd.Series, dest_bucket: pd.Series,
              dep_delay: pd.Series, taxi_out: pd.Series, distance: pd.Series) -> pd.Series:
        model = Network.from_json(model_json)
        pdf = pd.DataFrame({"carrier_index": carrier_index, "origin_bucket": origin_bucket,
                            "dest_bucket": dest_bucket, "dep_delay": dep_delay, "taxi_out": taxi_out,
                            "distance": distance})
        ok = pdf[["dep_delay", "taxi_out", "distance"]].notna().all(axis=1).to_numpy()
        out = np.full(len(pdf), np.nan)
        if ok.any():
            out[ok] = model.predict(batch_dict(pdf[ok]))
        return pd.Series(out).where(pd.Series(ok), None)

    return score(*[F.col(c) for c in INPUT_COLUMNS])


def evaluate(net: Network, rows: DataFrame, label: str = "label", eps: float = 1e-7) -> dict:
    """log_loss, accuracy and rmse over all rows, in one Spark aggregate."""
    scored = rows.select(F.col(label).cast("double").alias("y"), score_column(net).alias("p")) \
        .where(F.col("p").isNotNull())
    q = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    r = scored.agg(
        F.avg(-(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q))).alias("loss"),
        F.avg((F.when(F.col("p") > 0.5, 1.0).otherwise(0.0) == F.col("y")).cast("double")).alias("accuracy"),
        F.sqrt(F.avg((F.col("p") - F.col("y")) ** 2)).alias("rmse")).first()
    return {"loss": r["loss"], "accuracy": r["accuracy"], "rmse": r["rmse"]}


@dataclass
class TrainConfig:
    """Without ``steps_per_epoch`` an epoch visits every row once."""

    epochs: int = 10
    steps_per_epoch: int | None = 78_125
    batch_size: int = 64
    learning_rate: float = 0.001
    shards: int = 8
    seed: int = 42
    patience: int = 3
    max_rows_per_shard: int = 500_000


def shard_steps(shard: int, rows: int, shards: int, cfg: TrainConfig) -> int:
    """Steps of one shard in an epoch: a pass over its own rows, or its share of a fixed total."""
    if cfg.steps_per_epoch is None:
        return math.ceil(rows / cfg.batch_size)
    return cfg.steps_per_epoch * (shard + 1) // shards - cfg.steps_per_epoch * shard // shards


def _train_shard_fn(net_json: str, adam_json: str, shards: int, cfg: TrainConfig, epoch: int):
    batch_size, lr, seed = cfg.batch_size, cfg.learning_rate, cfg.seed

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        net = Network.from_json(net_json)
        adam = json.loads(adam_json)
        names = net.names()
        # One vector holds all parameters, so a step updates them at once; the network's arrays are views of it.
        params = net.flat()
        net.params = net.unflat(params)
        m, v = (np.concatenate([np.asarray(adam[a][k]).ravel() for k in names]) if adam[a] else np.zeros_like(params) for a in ("m", "v"))
        t = int(adam["t"])
        shard = int(pdf["shard"].iloc[0])
        pdf = pdf.sort_values("row_key", kind="mergesort").reset_index(drop=True)
        n = len(pdf)
        steps = shard_steps(shard, n, shards, cfg)
        if not steps:
            return pd.DataFrame(columns=["seen", "t", "state"])
        rng = np.random.default_rng([seed, epoch, shard])
        data = batch_dict(pdf)
        y_all = pdf["label"].to_numpy(dtype=float)
        order = rng.permutation(n)
        pos = 0
        loss_sum = acc_sum = sq_sum = 0.0
        seen = 0
        b1, b2, eps = 0.9, 0.999, 1e-7
        for _ in range(steps):
            if pos >= n:
                order = rng.permutation(n)
                pos = 0
            idx = order[pos:pos + batch_size]
            pos += batch_size
            batch = {k: a[idx] for k, a in data.items()}
            y = y_all[idx]
            grads, prob = net.gradients(batch, y)
            q = np.clip(prob, 1e-7, 1 - 1e-7)
            loss_sum += float(-(y * np.log(q) + (1 - y) * np.log(1 - q)).sum())
            acc_sum += float(((prob > 0.5).astype(float) == y).sum())
            sq_sum += float(((prob - y) ** 2).sum())
            seen += len(y)
            t += 1
            grad = np.concatenate([grads[k].ravel() for k in names])
            m = b1 * m + (1 - b1) * grad
            v = b2 * v + (1 - b2) * grad ** 2
            params -= lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        state = np.concatenate([params, m, v, np.array([loss_sum, acc_sum, sq_sum]) / seen])
        return pd.DataFrame({"seen": [seen], "t": [t], "state": [state]})
    return run


def mean_state(shard_states: DataFrame) -> tuple[np.ndarray, int]:
    """The mean of the shards' states, weighted by the rows each has seen, and the most steps of any.

    Spark adds them up by position, so the driver gets one state however many shards there are.
    """
    weight = F.col("seen")
    means = shard_states.select("seen", "t", F.posexplode("state")).groupBy("pos").agg(F.sum(weight * F.col("col")) / F.sum(weight), F.max("t"))
    rows = sorted(map(tuple, means.collect()))
    return np.array([r[1] for r in rows]), int(rows[0][2])


def shard_rows(rows: DataFrame, shards: int, seed: int, key: str = "row_key") -> DataFrame:
    return rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(shards)).cast("int"))


def train_network(train: DataFrame, validation: DataFrame, spec: NetworkSpec, cfg: TrainConfig,
                  log=None) -> tuple[Network, list[dict]]:
    """Data-parallel mini-batch Adam with early stopping on validation loss.

    ``train`` and ``validation`` hold the six input columns, ``label`` and a
    unique ``row_key``.  Returns the final network and one history dict per
    completed epoch.
    """
    from flightlab.session import cut_lineage, ship_package

    ship_package(train.sparkSession)
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in ["dep_delay", "distance", "taxi_out"]],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in ["dep_delay", "distance", "taxi_out"]],
                      F.count(F.lit(1)).alias("n")).first()
    net = Network.initial(spec, cfg.seed)
    net.num_mean = np.array([stats[f"m_{c}"] or 0.0 for c in ["dep_delay", "distance", "taxi_out"]])
    net.num_std = np.array([(stats[f"s_{c}"] or 1.0) or 1.0 for c in ["dep_delay", "distance", "taxi_out"]])
    # A shard is held in one pandas frame, so the shard count grows with the data.
    shards = max(cfg.shards, math.ceil((stats["n"] or 0) / cfg.max_rows_per_shard))
    # Partitioned by shard before the checkpoint, so the per-epoch grouping needs no shuffle.
    sharded = cut_lineage(shard_rows(train.select(*INPUT_COLUMNS, "label", "row_key"), shards, cfg.seed)
                          .repartition(shards, "shard"))
    adam = {"m": None, "v": None, "t": 0}
    history = []
    best = math.inf
    since_best = 0
    for epoch in range(1, cfg.epochs + 1):
        fn = _train_shard_fn(net.to_json(), json.dumps(adam), shards, cfg, epoch)
        state, steps = mean_state(sharded.groupBy("shard").applyInPandas(fn, "seen long, t long, state array<double>"))
        params, m, v = state[:-3].reshape(3, -1)
        loss, accuracy, square = state[-3:].tolist()
        net = net.with_flat(params)
        adam = {"m": {k: x.tolist() for k, x in net.unflat(m).items()}, "v": {k: x.tolist() for k, x in net.unflat(v).items()}, "t": steps}
        val = evaluate(net, validation)
        row = {"epoch": epoch, "loss": loss, "accuracy": accuracy, "rmse": math.sqrt(square),
               "val_loss": val["loss"], "val_accuracy": val["accuracy"], "val_rmse": val["rmse"]}
        history.append(row)
        if log:
            log.info("epoch %s: %s", epoch, row)
        if val["loss"] is not None and val["loss"] < best:
            best, since_best = val["loss"], 0
        else:
            since_best += 1
            if since_best >= cfg.patience:
                break
    return net, history


def early_stopping(history: DataFrame, patience: int = 3, run: str | None = None) -> DataFrame:
    """Per run, the epoch after which training stops: ``patience`` epochs without a new lowest val_loss.

    Takes a history table (epoch, val_loss[, run]) and returns (run, best_epoch, stop_epoch); a run
    that never stalls long enough stops at its last epoch.  The running minimum is a window per run.
    """
    from pyspark.sql import Window

    keys = [run] if run else []
    w = Window.partitionBy(*keys).orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    marked = history.withColumn("_prev_best", F.min("val_loss").over(w)).withColumn(
        "_improved", F.col("_prev_best").isNull() | (F.col("val_loss") < F.col("_prev_best")))
    best_so_far = Window.partitionBy(*keys).orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_best_epoch", F.max(F.when(F.col("_improved"), F.col("epoch"))).over(best_so_far))
    marked = marked.withColumn("_stalled", F.col("epoch") - F.col("_best_epoch"))
    whole = Window.partitionBy(*keys)
    stop = F.coalesce(F.min(F.when(F.col("_stalled") >= patience, F.col("epoch"))).over(whole),
                      F.max("epoch").over(whole))
    return (marked.withColumn("stop_epoch", stop).where(F.col("epoch") == F.col("stop_epoch"))
            .select(*keys, F.col("_best_epoch").alias("best_epoch"), "stop_epoch"))
