"""The stored table of current rows: deliveries, repeats and failures."""

import os

import pytest
from pyspark.sql import functions as F

from flightlab.plans import ingest
from flightlab.session import scratch_path
from flightlab.sources.current_table import CurrentTable
from tests.conftest import assert_same_rows

# Made-up flights: an id, the delivering month and a delay.
FIRST = [(1, 2015, 1, 5.0), (1, 2015, 1, 5.0), (2, 2015, 1, None), (3, 2015, 1, 0.0)]
SECOND = [(2, 2015, 2, None), (3, 2015, 2, 9.0), (4, 2015, 2, 1.0)]
COLUMNS = "flight_id long, archive_year int, archive_month int, arr_delay double"


@pytest.fixture
def table(spark):
    return CurrentTable(spark, scratch_path(spark, "current"), spark.createDataFrame([], COLUMNS).schema, buckets=3)


def changes(entry):
    return tuple(entry[c] for c in ("delivered", "inserted", "updated", "unchanged", "stored"))


def test_deliveries_are_counted_and_repeats_change_nothing(spark, table):
    first, second = (spark.createDataFrame(rows, COLUMNS) for rows in (FIRST, SECOND))
    assert table.read().count() == 0
    assert changes(table.merge(first, "2015-1")) == (3, 3, 0, 0, 3)
    assert changes(table.merge(second, "2015-2")) == (3, 1, 1, 1, 4)
    current = [(1, 2015, 1, 5.0), *SECOND]
    assert sorted(map(tuple, table.read().collect())) == current
    assert changes(table.merge(second, "2015-2")) == (3, 0, 0, 3, 4)
    assert changes(table.merge(first, "2015-1")) == (3, 0, 0, 3, 4)
    assert changes(table.merge(first.limit(0), "none")) == (0, 0, 0, 0, 4)
    assert sorted(map(tuple, table.read().collect())) == current


def test_a_failed_delivery_leaves_the_last_version(spark, table):
    first, second = (spark.createDataFrame(rows, COLUMNS) for rows in (FIRST, SECOND))
    table.merge(first, "2015-1")
    broken = second.withColumn("arr_delay", F.when(F.col("flight_id") == 4, F.raise_error(F.lit("lost")).cast("double")).otherwise(F.col("arr_delay")))
    with pytest.raises(Exception, match="lost"):
        table.merge(broken, "2015-2")
    assert table.read().count() == 3 and table.versions().count() == 1
    assert changes(table.merge(second, "2015-2")) == (3, 1, 1, 1, 4)


def test_only_touched_buckets_are_rewritten(spark, table):
    table.merge(spark.range(40).select(F.col("id").alias("flight_id"), F.lit(2015).alias("archive_year"), F.lit(1).alias("archive_month"),
                                       F.lit(0.0).alias("arr_delay")), "2015-1")
    before = {b["bucket"]: b["folder"] for b in table.latest()["buckets"]}
    table.merge(spark.createDataFrame(SECOND[:1], COLUMNS), "2015-2")
    after = {b["bucket"]: b["folder"] for b in table.latest()["buckets"]}
    assert len(before) == len(after) == 3 and sum(before[b] != after[b] for b in before) == 1
    assert table.read().count() == 40


def test_waiting_deliveries_are_applied_in_order_and_written_once(spark, table):
    third = [(1, 2015, 3, 5.0), (2, 2015, 3, 7.0), (2, 2015, 3, 7.0), (4, 2015, 3, None)]
    months = {(2015, 1): FIRST, (2015, 2): SECOND, (2015, 3): third}
    single = CurrentTable(spark, scratch_path(spark, "current"), table.schema, buckets=3)
    # The second month comes late, when the third is stored already.
    for batch in ([(2015, 1), (2015, 3)], [(2015, 2)]):
        expected = [changes(single.merge(spark.createDataFrame(months[m], COLUMNS), str(m))) for m in batch]
        rows = spark.createDataFrame([r for m in months.values() for r in m], COLUMNS)
        assert [changes(e) for e in table.merge_in_order(rows, batch)] == expected
        assert sorted(table.read().collect(), key=str) == sorted(single.read().collect(), key=str)
    assert len(os.listdir(f"{table.path}/data")) == 2


def test_monthly_deliveries_match_sql_and_can_be_repeated(spark, small_dir):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{small_dir}/flights.parquet') WHERE archive_year = 2015 AND archive_month < 5")
    folder, path = scratch_path(spark, "deliveries"), scratch_path(spark, "flights-current")
    given = spark.read.parquet(f"{small_dir}/flights.parquet").where("archive_year = 2015")
    given.where("archive_month < 3").write.parquet(f"{folder}/flights.parquet")
    ingest.current_flights_refresh(spark, folder, path)
    given.where("archive_month in (3, 4)").write.mode("append").parquet(f"{folder}/flights.parquet")
    for _ in range(2):
        assert_same_rows(ingest.current_flights_refresh(spark, folder, path), con, ingest.CURRENT_FLIGHTS_REFRESH_SQL)
    assert_same_rows(ingest.latest_flight_records(spark, folder, path), con, ingest.LATEST_FLIGHT_RECORDS_SQL)
