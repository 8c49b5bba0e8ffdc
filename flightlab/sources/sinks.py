"""File sinks: headered CSV, JSON lines and small JSON documents."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              partition_by: list[str] | None = None) -> str:
    """Write a headered CSV folder (no index column); NULL is an empty field.

    ``single_file`` coalesces to one part file and is meant for small results
    such as the decision table; large outputs keep their partitioning.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    (writer
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))
    return path


#: Text outputs are compressed, since the repeated field names make up most of them.  A compressed file
#: can't be split between readers, so its length is limited.
TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per row in sharded, compressed text files; NULL fields are left out."""
    (df.write.mode("overwrite")
       .options(**TEXT_OPTIONS)
       .option("ignoreNullFields", True)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
       .option("dateFormat", "yyyy-MM-dd")
       .json(path))
    return path


def write_json_document(spark: SparkSession, document: dict, path: str) -> str:
    """Write one small JSON document (already on the driver) as a one-line text file."""
    text = json.dumps(document, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(os.path.join(path, "*")).withColumnRenamed("value", "line")
