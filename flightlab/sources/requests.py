"""Scoring requests: one JSON object per request body, single- or multi-line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.functions.casts import text_to_double
from flightlab.sources.jsonl import accept_repeated_keys, parsed_object

BAD_JSON = "bad json"
NUMERIC_KEYS = [("dep_delay", "DEP_DELAY"), ("taxi_out", "TAXI_OUT"), ("distance", "DISTANCE")]
TEXT_KEYS = [("carrier", "CARRIER"), ("origin", "ORIGIN"), ("dest", "DEST")]


def _field_json(v: Column, key: str) -> Column:
    """The JSON text of one field of a variant object (NULL when missing)."""
    return F.to_json(F.try_variant_get(v, f"$.{key}", "variant"))


def numeric_field(v: Column, key: str) -> Column:
    """A JSON number, or a JSON string holding a decimal number, as double; else NULL."""
    raw = _field_json(v, key)
    text = F.when(raw.startswith('"'), F.try_variant_get(v, f"$.{key}", "string")).otherwise(raw)
    return text_to_double(text)


def string_field(v: Column, key: str) -> Column:
    """A JSON string unchanged; other JSON types give NULL."""
    raw = _field_json(v, key)
    return F.when(raw.startswith('"'), F.try_variant_get(v, f"$.{key}", "string"))


def json_record_scan(requests: DataFrame, body: str = "body", key: str = "request_id") -> tuple[DataFrame, DataFrame]:
    """Return (typed records of the six model inputs, rejects with reason 'bad json')."""
    tagged = accept_repeated_keys(requests).withColumn("_v", parsed_object(F.col(body)))
    v = F.col("_v")
    good = tagged.where(v.isNotNull()).select(
        key, *[numeric_field(v, k).alias(n) for n, k in NUMERIC_KEYS],
        *[string_field(v, k).alias(n) for n, k in TEXT_KEYS])
    bad = tagged.where(v.isNull()).select(key, F.lit(BAD_JSON).alias("reason"))
    return good, bad
