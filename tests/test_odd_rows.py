"""Every job that has a SQL statement of its result, run on the copy of the tables with nulls,
repeated rows and repeated keys, against DuckDB over the same files."""

import os

import duckdb
import pytest

from flightlab.plans import airports, categorical, decision, events, explore, ingest, logistic, reports
from tests.conftest import TABLES, assert_same_rows, data_root

CASES = [
    (decision.decision_table, decision.BEST_CELLS_SQL),
    (decision.ontime_grid, decision.ONTIME_GRID_SQL),
    (decision.apply_decision_table, decision.APPLY_DECISION_TABLE_SQL),
    (explore.train_day_join, explore.TRAIN_DAY_JOIN_SQL),
    (explore.holdout_day_join, explore.HOLDOUT_DAY_JOIN_SQL),
    (explore.row_counts, explore.ROW_COUNTS_SQL),
    (explore.describe_features, explore.DESCRIBE_FEATURES_SQL),
    (explore.hexbin_density, explore.HEXBIN_DENSITY_SQL),
    (explore.delay_histograms, explore.DELAY_HISTOGRAMS_SQL),
    (explore.top_delays, explore.TOP_DELAYS_SQL),
    (explore.preview_limit, explore.PREVIEW_LIMIT_SQL),
    (airports.us_airports, airports.US_AIRPORTS_SQL),
    (airports.numeric_casts, airports.NUMERIC_CASTS_SQL),
    (airports.timezone_lookup, airports.TIMEZONE_LOOKUP_SQL),
    (airports.airport_timezones, airports.AIRPORT_TIMEZONES_SQL),
    (airports.reject_malformed, airports.REJECT_MALFORMED_SQL),
    (airports.timezone_correct, airports.TIMEZONE_CORRECT_SQL),
    (airports.timezone_rejects, airports.TIMEZONE_REJECTS_SQL),
    (airports.utc_offset, airports.UTC_OFFSET_SQL),
    (events.flight_events, events.FLIGHT_EVENTS_SQL),
    (events.event_batches, events.EVENT_BATCHES_SQL),
    (events.timestamp_text, events.TIMESTAMP_TEXT_SQL),
    (logistic.labeled_features, logistic.LABELED_FEATURES_SQL),
    (logistic.threshold_evaluation, logistic.THRESHOLD_EVALUATION_SQL),
    (logistic.cancel_decision, logistic.CANCEL_DECISION_SQL),
    (categorical.vocabulary_index, categorical.VOCABULARY_INDEX_SQL),
    (categorical.hash_bucket, categorical.HASH_BUCKET_SQL),
    (categorical.dense_features, categorical.DENSE_FEATURES_SQL),
    (ingest.latest_flight_records, ingest.LATEST_FLIGHT_RECORDS_SQL),
    (airports.recent_delay_features, airports.RECENT_DELAY_FEATURES_SQL),
    (reports.punctuality_report, reports.PUNCTUALITY_REPORT_SQL),
]


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd, job, sql):
    folder, con = odd
    assert_same_rows(job(spark, folder), con, sql)
