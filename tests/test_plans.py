"""Physical plans: one exchange for the history, pushed filters, no Python on hot paths."""

from __future__ import annotations

from bookahead.operators import calendar as cal
from bookahead.operators import snapshots as snap


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_history_has_one_exchange_and_no_python(spark, small):
    raw = spark.read.parquet(f"{small}/calendar_rows.parquet")
    p = plan(cal.history_from_rows(raw))
    assert p.count("+- Exchange") == 1
    assert "Python" not in p and "ArrowEval" not in p
    assert "ReadSchema: struct<snapshot_key:string,listing_id:string,date:string,available:string>" in p


def test_select_snapshots_pushes_key_filters(spark, small):
    raw = spark.read.parquet(f"{small}/calendar_rows.parquet")
    p = plan(snap.select_snapshots(raw, "brenna", "calendar"))
    assert "StringStartsWith(snapshot_key,brenna_)" in p
    assert "StringEndsWith(snapshot_key,_calendar.csv)" in p
    assert "ReadSchema: struct<snapshot_key:string>" in p


def test_lookup_semi_join_reaches_below_history_aggregate(spark, small):
    from bookahead.plans import service

    optimized = service.answers_of(spark, small)._jdf.queryExecution().optimizedPlan().treeString()
    lines = optimized.splitlines()
    found = False
    for i, line in enumerate(lines):
        if "Aggregate [city" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for deeper in lines[i + 1:]:
                d = len(deeper) - len(deeper.lstrip(" :+-"))
                if d <= depth:
                    break
                if "Join LeftSemi" in deeper:
                    found = True
    # the requested listings filter the calendar rows before the history is aggregated
    assert found


def test_city_group_filter_reaches_scan(spark, small):
    from bookahead.plans.history import keys_of_cities

    raw = spark.read.parquet(f"{small}/calendar_rows.parquet")
    p = plan(cal.history_from_rows(raw.where(keys_of_cities(["brenna", "valdoria"]))))
    assert "StringStartsWith(snapshot_key,brenna_)" in p and "StringStartsWith(snapshot_key,valdoria_)" in p


def _first_exchange_child(p: str) -> str:
    """The operator right below the deepest (first-running) exchange in a formatted plan's tree."""
    tree = p.split("\n\n")[0].splitlines()
    idx = max(i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line)
    return tree[idx + 1] if idx + 1 < len(tree) else ""


def test_snapshot_states_aggregate_before_shuffle(spark, small):
    from bookahead.operators import transitions as tr

    raw = spark.read.parquet(f"{small}/calendar_rows.parquet")
    p = plan(tr.booking_events(cal.normalize_calendar(raw)))
    # repeated copies of a file collapse in a map-side aggregate before any row is shuffled
    assert "HashAggregate" in _first_exchange_child(p)
    assert "Window" in p
