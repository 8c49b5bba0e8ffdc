"""JSON-line flight records: parsing, quarantine and round trips.

Each line is parsed once into a VARIANT (``try_parse_json``), inside the JVM.
A line is a record when it parses and is a JSON object; typed fields are read
from the variant with exact, case-sensitive key paths, so a missing key, a
JSON null or an extra key never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (output column, JSON key, Spark type) of a flight record.
FLIGHT_FIELDS = [
    ("flight_id", "FLIGHT_ID", "bigint"),
    ("fl_date", "FL_DATE", "date"),
    ("carrier", "UNIQUE_CARRIER", "string"),
    ("fl_num", "FL_NUM", "int"),
    ("origin_airport_seq_id", "ORIGIN_AIRPORT_SEQ_ID", "string"),
    ("origin", "ORIGIN", "string"),
    ("dest_airport_seq_id", "DEST_AIRPORT_SEQ_ID", "string"),
    ("dest", "DEST", "string"),
    ("crs_dep_time", "CRS_DEP_TIME", "string"),
    ("dep_time", "DEP_TIME", "string"),
    ("dep_delay", "DEP_DELAY", "double"),
    ("taxi_out", "TAXI_OUT", "double"),
    ("wheels_off", "WHEELS_OFF", "string"),
    ("wheels_on", "WHEELS_ON", "string"),
    ("taxi_in", "TAXI_IN", "double"),
    ("crs_arr_time", "CRS_ARR_TIME", "string"),
    ("arr_time", "ARR_TIME", "string"),
    ("arr_delay", "ARR_DELAY", "double"),
    ("cancelled", "CANCELLED", "int"),
    ("diverted", "DIVERTED", "int"),
    ("distance", "DISTANCE", "double"),
]


def parsed_object(text: Column) -> Column:
    """The text as a VARIANT when it is one complete JSON object, else NULL.

    The parser ignores what follows a first value.  An object whose only closing brace ends the text
    has nothing after it and is parsed once.  In other texts, anything after the object would break the
    array or the object that it is wrapped in here.
    """
    flat = text.rlike(r"\A[ \t\r\n]*\{[^}]*\}[ \t\r\n]*\z")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = text.rlike(r"\A[ \t\r\n]*\{") & text.rlike(r"\}[ \t\r\n]*\z") & named.isNotNull()
    return F.when(flat, F.try_parse_json(text)).when(alone & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` parse objects that have a key twice; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def is_blank_line(text: Column) -> Column:
    """Whether a line has no characters at all; white space alone is content, though no record."""
    return text.isNull() | (text == F.lit(""))


def variant_field(v: Column, key: str, spark_type: str) -> Column:
    path = "$." + key if key.isidentifier() else f"$['{key}']"
    if spark_type == "date":
        text = F.try_variant_get(v, path, "string")
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    return F.try_variant_get(v, path, spark_type)


def number_field(v: Column, key: str) -> Column:
    """The field as a double if it is a JSON number, else NULL; text that looks like a number is none."""
    value = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), value.try_cast("double"))


def scanned_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id", fields=FLIGHT_FIELDS) -> DataFrame:
    """Each line that isn't empty: its id and typed fields, and its text only if it is not one JSON object."""
    parsed = accept_repeated_keys(lines).where(~is_blank_line(F.col(line_col))).select(
        id_col, line_col, parsed_object(F.col(line_col)).alias("_v"))
    return parsed.select(id_col, *[variant_field(F.col("_v"), key, t).alias(name) for name, key, t in fields],
                         F.when(F.col("_v").isNull(), F.col(line_col)).alias(line_col))


def jsonl_scan(lines: DataFrame, line_col: str = "line", id_col: str = "line_id",
               fields=FLIGHT_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Return (typed flight rows, quarantined lines).

    Empty lines give nothing; lines that are not one JSON object go to the
    quarantine output with their id and text.
    """
    return split_lines(scanned_lines(lines, line_col, id_col, fields), line_col, id_col)


def split_lines(scanned: DataFrame, line_col: str = "line", id_col: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """(typed flight rows, quarantined lines) of ``scanned_lines``."""
    return (scanned.where(F.col(line_col).isNull()).drop(line_col),
            scanned.where(F.col(line_col).isNotNull()).select(id_col, line_col))


def read_jsonl_files(spark, path: str) -> DataFrame:
    """JSON-line text files as (line_id, file_name, line).

    ``line_id`` is unique and the same for the same files and split settings;
    ``jsonl_scan`` then parses the lines.
    """
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_id"),
                       F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def json_roundtrip(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Each JSON-object line written back as JSON text, every key and value kept."""
    tagged = accept_repeated_keys(lines).withColumn("_v", parsed_object(F.col(line_col)))
    return tagged.where(F.col("_v").isNotNull()).select(id_col, F.to_json(F.col("_v")).alias("json"))
