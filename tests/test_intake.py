"""The account of taken-in lines and the training-day calendar."""

import datetime
import json

from pyspark.sql import functions as F

from flightlab import tables
from flightlab.plans import event_job, training_days


def test_every_line_and_event_is_accounted_for(spark, sf_dir, tmp_path):
    out = str(tmp_path / "intake")
    rows = event_job.intake_audit(spark, sf_dir, out).collect()
    lines = tables.read_table(spark, sf_dir, "flight_lines")
    assert len({(r["file_name"], r["outcome"]) for r in rows}) == len(rows)
    assert sum(r["lines"] for r in rows) == lines.count()
    assert sum(r["events"] for r in rows) == event_job.read_events(spark, out).count() > 0
    assert sum(r["events"] for r in rows if r["outcome"] != "corrected") == 0
    assert sum(r["lines"] for r in rows if r["outcome"] == "bad json") == spark.read.text(out + "/quarantine").count() > 0
    reasons = {"unknown airport", "malformed time", "bad coordinates"}
    assert sum(r["lines"] for r in rows if r["outcome"] in reasons) == spark.read.text(out + "/rejected").count() > 0


def test_outcome_of_each_kind_of_line(spark, tmp_path):
    # Made-up lines and airports; one airport has no usable coordinates.
    dimension = spark.createDataFrame([("A", 40.0, -75.0, "America/New_York"), ("B", None, None, "N/A")],
                                      "airport_seq_id string, latitude double, longitude double, zone string")
    flight = {"FLIGHT_ID": 1, "FL_DATE": "2015-03-01", "ORIGIN_AIRPORT_SEQ_ID": "A", "DEST_AIRPORT_SEQ_ID": "A", "CRS_DEP_TIME": "0900",
              "DEP_TIME": "0905", "WHEELS_OFF": "0915", "CRS_ARR_TIME": "1100"}
    never_left = {**flight, "DEP_TIME": None, "WHEELS_OFF": None}
    texts = [json.dumps(flight), json.dumps(flight), json.dumps(never_left), "", None, " ", "{", json.dumps({**flight, "ORIGIN_AIRPORT_SEQ_ID": None}),
             json.dumps({**flight, "DEP_TIME": "930"}), json.dumps({**flight, "DEST_AIRPORT_SEQ_ID": "B"})]
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id bigint, file_name string, line string")
    out = str(tmp_path / "intake")
    event_job.write_events(lines, dimension, out)
    found = {r["outcome"]: (r["lines"], r["events"]) for r in event_job.line_outcomes(lines, out).collect()}
    assert found == {"corrected": (3, 4), "empty": (2, 0), "bad json": (2, 0), "unknown airport": (1, 0), "malformed time": (1, 0),
                     "bad coordinates": (1, 0)}


def test_calendar_keeps_its_flags(spark, sf_dir, tmp_path):
    flights = tables.flights(spark, sf_dir)
    flags = {r["fl_date"]: r["is_train_day"] for r in training_days.traindays_build(spark, sf_dir, str(tmp_path)).collect()}
    n = len(flags)
    assert n == flights.select("fl_date").distinct().count() and None not in flags.values()
    assert abs(sum(flags.values()) - 0.7 * n) <= 4 * (0.21 * n) ** 0.5
    early = training_days.training_days(flights.where(F.col("fl_date") < datetime.date(2015, 6, 1)).repartition(3))
    assert all(flags[r["fl_date"]] == r["is_train_day"] for r in early.collect())
    for part in (datetime.date.weekday, lambda d: d.month):
        assert {(part(d), f) for d, f in flags.items()} == {(part(d), f) for d in flags for f in (True, False)}
    other = {r["fl_date"]: r["is_train_day"] for r in training_days.training_days(flights, seed=1).collect()}
    assert other != flags
