from flightlab.plans import decision as plan
from tests.conftest import assert_same_rows


def test_decision_table_matches_sql(spark, sf_dir, duck):
    assert_same_rows(plan.decision_table(spark, sf_dir), duck, plan.BEST_CELLS_SQL)


def test_grid_and_scores(spark, sf_dir, duck):
    assert_same_rows(plan.ontime_grid(spark, sf_dir), duck, plan.ONTIME_GRID_SQL)
    assert_same_rows(plan.target_score(spark, sf_dir), duck, plan.TARGET_SCORE_SQL)


def test_ontime_cell(spark, sf_dir, duck):
    assert_same_rows(plan.ontime_cell(spark, sf_dir), duck, plan.ONTIME_CELL_SQL)


def test_apply_decision_table(spark, sf_dir, duck):
    assert_same_rows(plan.apply_decision_table(spark, sf_dir), duck, plan.APPLY_DECISION_TABLE_SQL)


def test_approx_edges_within_rank_error(spark, sf_dir, duck):
    from flightlab.operators import decision as dec
    from flightlab import tables
    built = dec.build_decision_table(tables.flights(spark, sf_dir), tables.traindays(spark, sf_dir),
                                     approximate=True)
    n = duck.execute("SELECT count(*) FROM flights f JOIN traindays t ON f.fl_date = t.fl_date "
                     "WHERE t.is_train_day AND dep_delay IS NOT NULL").fetchall()[0][0]
    for p, e in zip(dec.DISTANCE_PROBS, built.edges):
        below, at_most = duck.execute(
            "SELECT count(*) FILTER (WHERE distance < ?), count(*) FILTER (WHERE distance <= ?) "
            "FROM flights f JOIN traindays t ON f.fl_date = t.fl_date "
            "WHERE t.is_train_day AND dep_delay IS NOT NULL", [e, e]).fetchall()[0]
        assert below + 1 - 0.02 * n <= p * n + 1e-9 or p == 0.0
        assert at_most + 0.02 * n >= p * n - 1e-9
    assert built.edges == sorted(built.edges)


def test_exact_quantiles_match_definition(spark):
    import random

    from flightlab.operators.quantiles import exact_quantiles
    rng = random.Random(3)
    # made-up values with many repeats, and one NULL
    values = [float(rng.choice([5, 5, 5, 7, 9, 12, 12, 40])) for _ in range(997)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    got = exact_quantiles(df, "x", probs)
    xs = sorted(v for v in values if v is not None)
    want = [min(v for v in xs if sum(1 for y in xs if y <= v) >= p * len(xs)) for p in probs]
    assert got == want
    assert exact_quantiles(df.where("x > 1000"), "x", probs) == [None] * len(probs)


def test_scratch_folders_live_below_the_checkpoint_root(spark):
    from flightlab.session import checkpoint_root, scratch_path
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
