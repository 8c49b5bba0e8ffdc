"""From raw documents to packed training sequences.

Five stages, each over everything that the one before kept: outlier rules, a quality classifier,
near-duplicate removal, removal of repeated passages, and packing.  The first four return the
columns of ``documents``; the last returns the placed pieces.

Documents are told apart by id and text, so those without an id, or with an id that another one
has too, take part like all others.  Rows that repeat id and text are one document: the third
stage keeps one of them.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm import jaccard, outliers, packing, passages, quality
from flightlab.llm.queries import byte_bpe_path
from flightlab.llm.storage import stored
from flightlab.session import scratch_path, ship_package


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the base rules or lie far outside the statistics of their language and source."""
    # Rows with the same key get the same verdict, and nulls within a struct are equal.
    keyed = docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("digest"), "lang", "source"))
    kept = outliers.judge_documents(keyed, id_col="row_key").where("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are less than 70 percent likely to be good, by a discriminant fitted on all labels."""
    ship_package(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    vector = quality.text_vector(F.col("text"))
    model = quality.fit(docs.join(labels, "doc_id").select("quality", vector.alias("vector")))
    return docs.withColumn("vector", vector).where(model.score(F.col("vector")) >= 0.7).drop("vector")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a missing id comes last."""
    ship_package(spark)
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicates(keyed, id_col="row_key").select("row_key", "component_id").distinct()
    rows = keyed.groupBy("row_key", "doc_id").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key", "copies")
    first = stored(groups.join(rows, "row_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.*"), "first-documents")
    once = keyed.join(first.where("copies = 1"), "row_key", "left_semi")
    repeated = keyed.join(first.where("copies > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.union(repeated).select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; every document stays."""
    ship_package(spark)
    cut = passages.remove_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 tokens."""
    ship_package(spark)
    return packing.pack(packing.token_pieces(docs, byte_bpe_path(), keep_ids=False))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn to the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
