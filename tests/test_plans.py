"""Plan shape: lookups are broadcast, row work stays in the JVM, filters reach the scan."""

from flightlab.plans import airports, decision, events, explore, logistic


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_time_correction_and_events_broadcast_and_stay_in_jvm(spark, sf_dir):
    for df in (airports.timezone_correct(spark, sf_dir), events.flight_events(spark, sf_dir)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_grid_and_evaluation_are_single_aggregates(spark, sf_dir):
    grid = _plan(decision.ontime_grid(spark, sf_dir))
    assert "SortMergeJoin" not in grid and not any(node in grid for node in PYTHON_NODES)
    from flightlab.models import logistic as lg
    evaluation = _plan(lg.threshold_evaluation(logistic._holdout_scored(spark, sf_dir, lg.EXAMPLE_WEIGHTS)))
    assert "BroadcastHashJoin" in evaluation and "SortMergeJoin" not in evaluation
    assert evaluation.count("HashAggregate") <= 2   # partial and final of one aggregate


def test_filters_are_pushed_to_the_scan(spark, sf_dir):
    plan = explore.range_filter(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(dep_delay,-20.0)" in plan and "LessThan(distance,2000.0)" in plan
    assert "ReadSchema: struct<flight_id:bigint,fl_date:date,dep_delay:double,arr_delay:double,distance:double>" in plan
