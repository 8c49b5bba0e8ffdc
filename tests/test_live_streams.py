"""Live scores and delay windows over a stream of event messages."""

import json

import duckdb
import pytest

from flightlab import tables
from flightlab.session import scratch_path
from flightlab.streaming import delay_windows, live_scores
from tests.conftest import assert_same_rows


@pytest.fixture
def messages(spark, small_dir):
    return tables.read_table(spark, small_dir, "event_messages")


@pytest.fixture(scope="module")
def small_duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("flights", "event_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def run(spark, start, schema, folder):
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    start(source).awaitTermination()


def test_a_score_is_out_before_the_arrival_and_completed_later(spark, small_dir, small_duck, messages):
    folder, out = scratch_path(spark, "messages"), scratch_path(spark, "scores")
    flights = tables.flights(spark, small_dir)
    start = lambda source: live_scores.start_live_scores(source, flights, out, out + "-checkpoint", trigger={"availableNow": True})
    messages.where("event_type <> 'arrived'").write.parquet(folder)
    run(spark, start, messages.schema, folder)
    early = {r["flight_id"]: r for r in live_scores.read_live_scores(spark, out).collect()}
    assert early and all(r["arr_delay"] is None and r["correct"] is None for r in early.values())
    messages.where("event_type = 'arrived'").write.mode("append").parquet(folder)
    run(spark, start, messages.schema, folder)
    assert_same_rows(live_scores.read_live_scores(spark, out), small_duck, live_scores.LIVE_FLIGHT_SCORES_SQL)
    written = spark.read.parquet(out).count()
    run(spark, start, messages.schema, folder)
    assert spark.read.parquet(out).count() == written
    complete = {r["flight_id"]: r["p"] for r in live_scores.read_live_scores(spark, out).collect()}
    assert complete == {i: r["p"] for i, r in early.items()}


def test_odd_messages_give_no_or_partial_scores(spark):
    # Made-up messages: a text in place of a number, unreadable data, no flight id, and an earlier version that comes late.
    body = lambda **fields: json.dumps({"FLIGHT_ID": 7, "ORIGIN_AIRPORT_SEQ_ID": "a", "DEST_AIRPORT_SEQ_ID": "b", **fields})
    rows = [(1, "wheelsoff", 5, body(DEP_DELAY=3, TAXI_OUT="12")), (2, "wheelsoff", 4, body(DEP_DELAY=99, TAXI_OUT=1)), (3, "arrived", 6, "{"),
            (4, "wheelsoff", 5, '{"DEP_DELAY": 1}'), (5, "arrived", 9, body(FLIGHT_ID=8, ARR_DELAY=1)), (6, "arrived", 9, body(ARR_DELAY=20))]
    table = spark.createDataFrame(rows, "message_id long, event_type string, s long, event_data string").selectExpr(
        "*", "timestamp_seconds(s) AS publish_time", "timestamp_seconds(s) AS notify_time")
    distances = spark.createDataFrame([("a", "b", 500.0)], "from_id string, to_id string, distance double")
    found = live_scores.score(live_scores.decisive_messages(table), distances).collect()
    assert [(r["flight_id"], r["dep_delay"], r["taxi_out"], r["distance"], r["p"], r["decision"], r["arr_delay"], r["correct"]) for r in found] == [
        (7, 3.0, None, 500.0, None, None, 20.0, None)]


@pytest.mark.parametrize("files", [1, 5])
def test_delay_windows_do_not_depend_on_batches(spark, small_duck, messages, files):
    folder, out = scratch_path(spark, "messages"), scratch_path(spark, "windows")
    start = lambda source: delay_windows.start_delay_windows(source, out, out + "-checkpoint", trigger={"availableNow": True})
    # Dealt by a hash, so late and repeated messages fall into batches of their own.
    messages.repartition(files, "publish_time", "event_data").write.parquet(folder)
    run(spark, start, messages.schema, folder)
    assert_same_rows(delay_windows.read_delay_windows(spark, out), small_duck, delay_windows.AIRPORT_DELAY_WINDOWS_SQL)


def test_only_fields_of_messages_are_grouped(messages):
    plan = live_scores.decisive_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert "variant_get" not in plan.split("\n")[0] and "variant_get" in plan


def test_delays_leave_the_text_of_messages_behind(messages):
    assert delay_windows.airport_delays(messages, 5).columns == ["message_id", "event_type", "slot", "airport_seq_id", "dep_delay", "arr_delay"]
