"""Delays of the time before a flight, against a comparison of all pairs."""

import datetime as dt
import random

from flightlab.operators.recent_delays import recent_delay_features
from flightlab.plans import airports
from tests.conftest import assert_same_rows

COLUMNS = ("flight_id long, origin_airport_seq_id string, dest_airport_seq_id string, crs_dep_time timestamp_ntz, dep_time timestamp_ntz, "
           "arr_time timestamp_ntz, dep_delay double, arr_delay double")


def test_trailing_means_equal_brute_force_with_ties(spark):
    rng, start = random.Random(1), dt.datetime(2015, 3, 1)
    minutes = lambda n: dt.timedelta(minutes=n)
    rows = []
    for i in range(400):
        # Made-up flights on a grid of ten minutes, so many leave or arrive at one instant or just a span apart.
        planned, late = start + minutes(10 * rng.randrange(40)), 10 * rng.randrange(-2, 5)
        missing = rng.random() < 0.1
        rows.append((i, rng.choice("AAAB"), rng.choice("ABC"), planned, planned + minutes(late), None if missing else planned + minutes(late + 50),
                     None if i % 50 == 7 else float(late), None if missing else float(rng.randrange(-9, 60))))
    left = {r[0]: r[3] + minutes(r[6]) for r in rows if r[6] is not None}
    expected = []
    for i, a, b, *_ in rows:
        if i in left:
            recent = lambda at: at is not None and left[i] - minutes(30) <= at < left[i]
            gone = [r[6] for r in rows if r[0] in left and r[1] == a and recent(left[r[0]])]
            come = [r[7] for r in rows if r[0] in left and r[2] == b and r[7] is not None and recent(left[r[0]] + (r[5] - r[4]))]
            expected.append((i, left[i], len(gone), sum(gone) / len(gone) if gone else None, len(come), sum(come) / len(come) if come else None))
    found = recent_delay_features(spark.createDataFrame(rows, COLUMNS), span_minutes=30)
    assert sorted(map(tuple, found.collect())) == expected
    assert recent_delay_features(spark.createDataFrame([], COLUMNS)).count() == 0


def test_recent_delays_match_sql(spark, sf_dir, duck):
    assert_same_rows(airports.recent_delay_features(spark, sf_dir), duck, airports.RECENT_DELAY_FEATURES_SQL)
