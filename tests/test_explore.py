import math

from pyspark.sql import functions as F

from flightlab.plans import explore as plan
from tests.conftest import assert_same_rows, duck_rows


def test_day_joins(spark, sf_dir, duck):
    assert_same_rows(plan.train_day_join(spark, sf_dir), duck, plan.TRAIN_DAY_JOIN_SQL)
    assert_same_rows(plan.holdout_day_join(spark, sf_dir), duck, plan.HOLDOUT_DAY_JOIN_SQL)


def test_filters_and_label(spark, sf_dir, duck):
    assert_same_rows(plan.range_filter(spark, sf_dir), duck, plan.RANGE_FILTER_SQL)
    assert_same_rows(plan.analysis_filter(spark, sf_dir), duck, plan.ANALYSIS_FILTER_SQL)
    assert_same_rows(plan.departed_filter(spark, sf_dir), duck, plan.DEPARTED_FILTER_SQL)
    assert_same_rows(plan.completed_flights(spark, sf_dir), duck, plan.COMPLETED_FLIGHTS_SQL)
    assert_same_rows(plan.ontime_label(spark, sf_dir), duck, plan.ONTIME_LABEL_SQL)


def test_orderings(spark, sf_dir, duck):
    got = plan.order_by_delay(spark, sf_dir).collect()
    delays = [r["dep_delay"] for r in got]
    assert delays == sorted(delays, reverse=True)
    assert_same_rows(plan.order_by_delay(spark, sf_dir), duck, plan.ORDER_BY_DELAY_SQL)
    assert_same_rows(plan.sql_over_views(spark, sf_dir), duck, plan.SQL_OVER_VIEWS_SQL)
    assert [tuple(r) for r in plan.top_delays(spark, sf_dir).orderBy("rank").collect()] == \
        duck_rows(duck, plan.TOP_DELAYS_SQL)
    assert [tuple(r) for r in plan.preview_limit(spark, sf_dir).orderBy("row_no").collect()] == \
        duck_rows(duck, plan.PREVIEW_LIMIT_SQL)


def test_summaries(spark, sf_dir, duck):
    assert_same_rows(plan.row_counts(spark, sf_dir), duck, plan.ROW_COUNTS_SQL)
    assert_same_rows(plan.describe_features(spark, sf_dir), duck, plan.DESCRIBE_FEATURES_SQL, digits=6)
    assert_same_rows(plan.hexbin_density(spark, sf_dir), duck, plan.HEXBIN_DENSITY_SQL, digits=6)
    assert_same_rows(plan.delay_histograms(spark, sf_dir), duck, plan.DELAY_HISTOGRAMS_SQL, digits=6)


def test_quantile_thresholds_within_rank_error(spark, sf_dir, duck):
    got = plan.quantile_thresholds(spark, sf_dir).collect()
    assert len(got) == 10
    for r in got:
        col = r["column_name"]
        n, below, at_most = duck.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {col} < ?), count(*) FILTER (WHERE {col} <= ?) "
            "FROM flights f JOIN traindays t ON f.fl_date = t.fl_date "
            "WHERE t.is_train_day AND dep_delay IS NOT NULL", [r["value"], r["value"]]).fetchall()[0]
        target = r["p"] * n
        # ranks of the value span below+1 .. at_most; one of them must be within 0.02 N of p N
        assert below + 1 - 0.02 * n <= target + 1e-9 or r["p"] == 0.0
        assert at_most + 0.02 * n >= target - 1e-9


def test_bernoulli_sample_is_repeatable(spark, sf_dir):
    a = plan.bernoulli_sample(spark, sf_dir)
    b = plan.bernoulli_sample(spark, sf_dir)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = plan._flights(spark, sf_dir).select("flight_id").distinct().count()
    kept = a.select("flight_id").distinct().count()
    assert abs(kept - 0.02 * n) <= 4 * math.sqrt(0.0196 * n)
    other = plan.bernoulli_sample(spark, sf_dir, seed=21).select("flight_id").distinct()
    assert other.exceptAll(a.select("flight_id").distinct()).count() > 0
    # rows sharing a flight_id are kept together
    f = plan._flights(spark, sf_dir)
    kept_ids = a.select("flight_id").distinct()
    assert f.join(kept_ids, "flight_id").count() == a.count()
    assert a.where(F.col("flight_id").isNull()).count() == 0
