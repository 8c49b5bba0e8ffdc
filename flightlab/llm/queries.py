"""Each operator with production settings over a dataset folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm import (bpe, decontaminate, hardnegatives, htmltext, jaccard, language, lattice, neighbours, outliers, packing,
                           passages, quality, whitening)
from flightlab.llm.storage import stored
from flightlab.llm.vectors import usable_vectors
from flightlab.session import cut_lineage, ensure_parallelism, ship_package


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table, with at least a partition per core."""
    ship_package(spark)
    return ensure_parallelism(spark.read.parquet(f"{folder}/{name}.parquet").select(*columns))


def byte_bpe_path() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = byte_bpe_path()
    ids = table(spark, folder, "documents", "doc_id", "text").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return packing.pack(packing.token_pieces(docs, byte_bpe_path(), keep_ids=False))


def outlier_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the robust outlier verdict of every document."""
    return outliers.judge_documents(table(spark, folder, "documents", "doc_id", "text", "lang", "source"))


def fold_of(column: str, folds: int) -> Column:
    """A fixed fold of each key, from the checksum of its decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a discriminant fitted on three of four folds."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    scored = cut_lineage(docs.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"),
                                     quality.text_vector(F.col("text")).alias("vector")))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.fit(scored.where(~F.col("held_out")).join(labels, "doc_id"))
    return (scored.select("doc_id", "held_out", model.score(F.col("vector")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model fitted on four of five folds."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = fold_of("doc_id", 5) == 0
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict(spark, F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings", "vec_id", "embedding")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", htmltext.extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word sequences overlap by nine tenths."""
    return jaccard.near_duplicates(table(spark, folder, "documents", "doc_id", "text"), size=3, percent=90)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place, already has."""
    return passages.remove_repeats(table(spark, folder, "documents", "doc_id", "text"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of four of five folds."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = fold_of("doc_id", 5) == 1
    return lattice.score_texts(docs, ~held_out, pieces).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, by windows of ten words."""
    found = decontaminate.find_items(table(spark, folder, "documents", "doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def whole_numbers(vector: Column) -> Column:
    """A vector's components in steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 256))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100.

    Where the id is divisible by 7, the label moves on to the next of ten, so labels hold some noise.
    """
    rows = table(spark, folder, "embeddings", "vec_id", "embedding", "label")
    rows = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    usable = usable_vectors(rows, F.col("embedding")).withColumn("embedding", whole_numbers(F.col("embedding")))
    return hardnegatives.mine(usable, F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in the first four whitened components, fitted on the distinct vectors.

    ``deviation`` is the squared distance from the mean of the distinct vectors, times the square of
    their number; it is exact, and null if it exceeds the range of a long.
    """
    rows = usable_vectors(table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("embedding"))
    rows = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = whitening.fit(distinct, "x")
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    wide = lambda value: F.lit(value).cast("decimal(38,0)") if isinstance(value, int) else value.cast("decimal(38,0)")
    squares, products = add(F.transform("x", lambda a: a * a)), add(F.zip_with("x", sums, lambda a, s: a * s))
    # The sum of (n * x - sum)^2, multiplied out so that only three products need wide numbers.
    deviation = wide(model.n * model.n) * squares - wide(2 * model.n) * products + wide(sum(int(s) ** 2 for s in model.sums))
    values = rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode(model.transform(F.col("x"))).alias("place", "whitened"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return values.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("place")).alias("explained"),
                         F.lit(model.identity_error(distinct, "x")).alias("identity_error"))
