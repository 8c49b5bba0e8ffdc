"""Hand-written rows for cases that the tables do not contain."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightlab.functions import clock
from flightlab.operators.quantiles import exact_quantiles
from flightlab.plans import events, ingest
from flightlab.sources.archives import typed_flight_rows
from flightlab.sources import jsonl
from flightlab.sources.jsonl import parsed_object


def test_only_one_complete_json_object_counts(spark):
    # Deliberately malformed texts, made up for the test.
    texts = {'{"A": 1}': True, ' \t\n{"A": [1, 2]}\r\n': True, '{"A": 1} trailing': False, '{"A": 1}{"B": 2}': False,
             '{"A": 1},{"B": 2}': False, '{"A": 1}],[{"B": 2}': False, '[{"A": 1}]': False, '"{}"': False, '': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r["t"]: r["ok"] for r in rows.select("t", parsed_object(F.col("t")).isNotNull().alias("ok")).collect()}
    assert found == texts


def test_clock_fields_are_exactly_four_digits(spark):
    rows = spark.createDataFrame([("0830",), ("0830\n",), ("2400",), ("930",)], "t string")
    assert [r[0] for r in rows.select(clock.hhmm_minutes("t")).collect()] == [510, None, 1440, None]


def test_wide_archive_keeps_its_last_columns(spark):
    header = ",".join([f"X{i}" for i in range(109)] + ["DISTANCE"])
    lines = [(1, 2015, 1, "a.csv", 1, header, None), (1, 2015, 1, "a.csv", 2, "," * 109 + "250", None)]
    rows = spark.createDataFrame(lines, "archive_id long, archive_year int, archive_month int, member_name string, "
                                        "line_no long, line string, error string")
    assert typed_flight_rows(rows).first()["distance"] == 250


def test_current_flights_keep_stored_rows(spark, small_dir, tmp_path):
    path = f"file://{tmp_path}/current"
    first = ingest.latest_flight_records(spark, small_dir, path)
    extra = first.limit(1).withColumn("flight_id", F.lit(-7).cast("long"))
    ingest.current_table(spark, first, path).merge(extra, "extra")
    # What a failed write leaves behind is no part of the table.
    extra.withColumn("flight_id", F.lit(-8).cast("long")).write.parquet(path + "/data/left-behind")
    again = ingest.latest_flight_records(spark, small_dir, path)
    assert again.where("flight_id = -7").count() == 1
    assert again.count() == first.count() + 1


def test_quantiles_do_not_rely_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(100_000).withColumn("v", F.pmod(F.col("id") * 7919, F.lit(100_000)))
        found = exact_quantiles(values, "v", [0.0, 0.2, 0.5, 1.0])
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == [0, 19_999, 49_999, 99_999]


def test_quarantined_lines_are_written(spark, small_dir, tmp_path):
    good = events.jsonl_scan(spark, small_dir, f"file://{tmp_path}/q")
    lines = spark.read.parquet(f"{small_dir}/flight_lines.parquet").where("trim(line) != ''").count()
    assert good.count() + spark.read.text(f"file://{tmp_path}/q").count() == lines


def test_objects_with_a_repeated_key_are_records(spark):
    # a made-up line; the last value of a key counts
    lines = spark.createDataFrame([(1, '{"FL_NUM": 1, "FL_NUM": 2}'), (2, '{"FL_NUM": 1')], "line_id long, line string")
    good, bad = jsonl.jsonl_scan(lines)
    assert [(r.line_id, r.fl_num) for r in good.collect()] == [(1, 2)] and [r.line_id for r in bad.collect()] == [2]
    assert [r.json for r in jsonl.json_roundtrip(lines).collect()] == ['{"FL_NUM":2}']
