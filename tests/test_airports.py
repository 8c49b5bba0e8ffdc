from flightlab.plans import airports as plan
from tests.conftest import assert_same_rows


def test_us_airports(spark, sf_dir, duck):
    assert_same_rows(plan.us_airports(spark, sf_dir), duck, plan.US_AIRPORTS_SQL)


def test_projection_and_casts(spark, sf_dir, duck):
    assert_same_rows(plan.airport_projection(spark, sf_dir), duck, plan.AIRPORT_PROJECTION_SQL)
    assert_same_rows(plan.numeric_casts(spark, sf_dir), duck, plan.NUMERIC_CASTS_SQL)


def test_timezone_lookup(spark, sf_dir, duck):
    assert_same_rows(plan.timezone_lookup(spark, sf_dir), duck, plan.TIMEZONE_LOOKUP_SQL)


def test_airport_timezones(spark, sf_dir, duck):
    assert_same_rows(plan.airport_timezones(spark, sf_dir), duck, plan.AIRPORT_TIMEZONES_SQL)


def test_parse_and_reject(spark, sf_dir, duck):
    assert_same_rows(plan.parse_hhmm(spark, sf_dir), duck, plan.PARSE_HHMM_SQL)
    assert_same_rows(plan.reject_malformed(spark, sf_dir), duck, plan.REJECT_MALFORMED_SQL)


def test_timezone_correct(spark, sf_dir, duck):
    assert_same_rows(plan.timezone_correct(spark, sf_dir), duck, plan.TIMEZONE_CORRECT_SQL)
    assert_same_rows(plan.timezone_rejects(spark, sf_dir), duck, plan.TIMEZONE_REJECTS_SQL)


def test_lookup_local_offsets_rollover(spark, sf_dir, duck):
    assert_same_rows(plan.airport_lookup_join(spark, sf_dir), duck, plan.AIRPORT_LOOKUP_JOIN_SQL)
    assert_same_rows(plan.local_to_utc(spark, sf_dir), duck, plan.LOCAL_TO_UTC_SQL)
    assert_same_rows(plan.utc_offset(spark, sf_dir), duck, plan.UTC_OFFSET_SQL)
    assert_same_rows(plan.overnight_rollover(spark, sf_dir), duck, plan.OVERNIGHT_ROLLOVER_SQL)


def test_clock_edge_cases(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from flightlab.functions import clock
    # made-up flight dates and clock values around daylight-saving switches
    rows = [("2015-01-15", "0830", "America/New_York"), ("2015-07-15", "0830", "America/New_York"),
            ("2015-01-15", "2400", "America/Los_Angeles"), ("2015-03-08", "1200", "America/New_York"),
            ("2015-11-01", "1200", "America/New_York")]
    df = spark.createDataFrame(rows, "d string, t string, z string").withColumn("d", F.col("d").cast("date"))
    out = df.select(
        clock.to_utc("d", clock.hhmm_minutes("t"), F.col("z"), "midnight").alias("mid"),
        clock.to_utc("d", clock.hhmm_minutes("t"), F.col("z"), "exact").alias("exact"),
        clock.utc_offset_seconds("d", F.col("z")).alias("off")).collect()
    assert out[0].mid == dt.datetime(2015, 1, 15, 13, 30) and out[0].off == -18000
    assert out[1].mid == dt.datetime(2015, 7, 15, 12, 30) and out[1].off == -14400
    assert out[2].mid == dt.datetime(2015, 1, 16, 8, 0)
    assert out[3].mid == dt.datetime(2015, 3, 8, 17, 0) and out[3].exact == dt.datetime(2015, 3, 8, 16, 0)
    assert out[4].mid == dt.datetime(2015, 11, 1, 16, 0) and out[4].exact == dt.datetime(2015, 11, 1, 17, 0)
    bad = spark.createDataFrame([("930",), ("12",), ("xx30",), (" 0815",), ("08:15",), ("2575",), ("",)], "t string")
    got = [r[0] for r in bad.select(clock.hhmm_minutes("t")).collect()]
    assert got == [None, None, None, None, None, 1575, None]


def test_detailed_zone_borders_are_filed_once(spark):
    import numpy as np

    from flightlab.operators.zones import boundary_index, zones_of_points
    # a made-up star of 20,000 corners, twice in the table, and a square on the grid lines with a whole cell inside
    angles = np.linspace(0, 2 * np.pi, 20_001)[:-1]
    radius = 8 + np.sin(40 * angles)
    star = np.stack([radius * np.cos(angles) - 100, radius * np.sin(angles) + 40], axis=1)
    square = np.array([[-97.0, 36.0], [-93.0, 36.0], [-93.0, 39.0], [-97.0, 39.0]])
    rings = [("Star", star), ("Star", star), ("Area", square)]
    closed = [(i, name, [tuple(map(float, p)) for p in (*ring, ring[0])]) for i, (name, ring) in enumerate(rings)]
    polygons = spark.createDataFrame(closed, "polygon_id int, zone string, ring array<struct<lng: double, lat: double>>")
    assert boundary_index(polygons).count() < 25_000

    def inside(ring, x, y):
        a, b = ring, np.roll(ring, -1, axis=0)
        crossing = (a[:, 1] > y) != (b[:, 1] > y)
        a, b = a[crossing], b[crossing]
        return (x < (b[:, 0] - a[:, 0]) * (y - a[:, 1]) / (b[:, 1] - a[:, 1]) + a[:, 0]).sum() % 2 == 1

    points = [(float(x), float(y)) for x, y in np.random.default_rng(1).uniform([-110, 30], [-90, 50], (1500, 2))] + [(-95.0, 38.0)]
    expected = {p: "Area" if inside(square, *p) else "Star" if inside(star, *p) else None for p in points}
    found = zones_of_points(spark.createDataFrame(points, "longitude double, latitude double"), polygons).collect()
    assert {(r.longitude, r.latitude): r.zone for r in found} == expected
    assert set(expected.values()) == {"Area", "Star", None}
