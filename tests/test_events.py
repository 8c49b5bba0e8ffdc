import json
import os

from pyspark.sql import functions as F

from flightlab.plans import events as plan
from flightlab.sources import jsonl
from tests.conftest import assert_same_rows


def test_flight_events(spark, sf_dir, duck):
    assert_same_rows(plan.flight_events(spark, sf_dir), duck, plan.FLIGHT_EVENTS_SQL)


def test_route_by_type_values_parse_to_events(spark, sf_dir):
    routed = plan.route_by_type(spark, sf_dir).collect()
    events = plan.flight_events(spark, sf_dir)
    assert len(routed) == events.count()
    for r in routed[:500]:
        obj = json.loads(r["value"])
        assert obj["EVENT_TYPE"] == r["topic"]
        assert all(v is not None for v in obj.values())
        assert all(k == k.upper() for k in obj)
    counts = {}
    for r in routed:
        counts[r["topic"]] = counts.get(r["topic"], 0) + 1
    want = {r["event_type"]: r["count"] for r in events.groupBy("event_type").count().collect()}
    assert counts == want


def test_message_jobs(spark, sf_dir, duck):
    assert_same_rows(plan.publish_timestamp(spark, sf_dir), duck, plan.PUBLISH_TIMESTAMP_SQL)
    assert_same_rows(plan.event_time_slice(spark, sf_dir), duck, plan.EVENT_TIME_SLICE_SQL)
    assert_same_rows(plan.event_batches(spark, sf_dir), duck, plan.EVENT_BATCHES_SQL)
    assert_same_rows(plan.timestamp_text(spark, sf_dir), duck, plan.TIMESTAMP_TEXT_SQL)


def _python_records(lines):
    """Brute-force reading of JSON lines with the standard library."""
    out = {}
    for line_id, text in lines:
        if text is None or not text.strip():
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out[line_id] = obj
    return out


def test_json_roundtrip_and_scan(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/flight_lines.parquet").select("line_id", "line").collect()
    want = _python_records([(r["line_id"], r["line"]) for r in lines])
    got = {r["line_id"]: json.loads(r["json"]) for r in plan.json_roundtrip(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)
    scanned = {r["line_id"]: r for r in plan.jsonl_scan(spark, sf_dir).collect()}
    assert scanned.keys() == want.keys()
    for k, obj in list(want.items())[:300]:
        row = scanned[k]
        assert row["flight_id"] == obj.get("FLIGHT_ID")
        assert row["carrier"] == obj.get("UNIQUE_CARRIER")
        assert row["dep_time"] == obj.get("DEP_TIME")
        dd = obj.get("DEP_DELAY")
        assert row["dep_delay"] == (float(dd) if dd is not None else None)


def test_jsonl_quarantine(spark):
    # made-up lines for the test: one good record, one truncated, one array, one of spaces, one empty
    df = spark.createDataFrame([(1, '{"FLIGHT_ID": 7, "FL_DATE": "2015-01-02", "EXTRA": 1}'),
                                (2, '{"FLIGHT_ID": 8, "FL_'), (3, '[1, 2]'), (4, '   '), (5, '')],
                               "line_id long, line string")
    good, bad = jsonl.jsonl_scan(df)
    assert [(r["line_id"], r["flight_id"], str(r["fl_date"])) for r in good.collect()] == [(1, 7, "2015-01-02")]
    assert sorted(r["line_id"] for r in bad.collect()) == [2, 3, 4]


def test_jsonl_sink_reads_back(spark, sf_dir):
    lines = plan.jsonl_sink(spark, sf_dir).collect()
    events = plan.flight_events(spark, sf_dir)
    assert len(lines) == events.count()
    parsed = [json.loads(r["line"]) for r in lines]
    assert all(None not in p.values() for p in parsed)
    assert sorted(p["EVENT_TYPE"] for p in parsed) == sorted(
        r["event_type"] for r in events.select("event_type").collect())
    sample = events.where(F.col("event_type") == "arrived").limit(1).collect()[0]
    match = [p for p in parsed if p["FLIGHT_ID"] == sample["flight_id"] and p["EVENT_TYPE"] == "arrived"]
    assert match and match[0]["ARR_TIME"] == sample["arr_time"].strftime("%Y-%m-%d %H:%M:%S")


def stored_bytes(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_jsonl_sink_takes_little_space(spark, small_dir, tmp_path):
    lines = plan.jsonl_sink(spark, small_dir, str(tmp_path / "events"))
    assert stored_bytes(tmp_path) < lines.agg(F.sum(F.octet_length("line"))).first()[0] / 4


def test_topics_take_little_space(spark, small_dir, tmp_path):
    routed = plan.route_by_type(spark, small_dir, str(tmp_path / "topics"))
    assert stored_bytes(tmp_path) < routed.agg(F.sum(F.octet_length("value"))).first()[0] / 4


def test_read_jsonl_files(spark, tmp_path):
    # made-up shard file: two records, a blank line and a truncated one
    path = tmp_path / "flights-00000.jsonl"
    path.write_text('{"FLIGHT_ID": 1, "DEP_TIME": "0830"}\n\n{"FLIGHT_ID": 2, "DEP_TIME": null}\n{"FLIGHT_\n')
    lines = jsonl.read_jsonl_files(spark, str(tmp_path))
    assert lines.select("line_id").distinct().count() == 4
    good, bad = jsonl.jsonl_scan(lines)
    assert sorted((r.flight_id, r.dep_time) for r in good.collect()) == [(1, "0830"), (2, None)]
    assert [r.line for r in bad.collect()] == ['{"FLIGHT_']


def test_parsed_lines_keep_only_the_text_of_bad_ones(spark):
    # Made-up lines: a record, two that are none, and an empty one.
    lines = spark.createDataFrame([(1, '{"FLIGHT_ID": 7}'), (2, "[1]"), (3, "{"), (4, "")], "line_id long, line string")
    rows = jsonl.scanned_lines(lines).select("line_id", "flight_id", "line").collect()
    assert sorted(map(tuple, rows)) == [(1, 7, None), (2, None, "[1]"), (3, None, "{")]
