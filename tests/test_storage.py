"""Stored layouts and their laws: clustered files, versioned merges, JDBC round trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bookahead.operators import calendar as cal
from bookahead.plans.storage import (
    history_table,
    merge_history,
    refresh_cities,
)
from bookahead.sources import clustered, filestore


def history(spark, folder):
    return cal.history_from_rows(spark.read.parquet(f"{folder}/calendar_rows.parquet"))


def test_clustered_files_have_disjoint_sorted_ranges(spark, small, scratch):
    path = f"{scratch}/clustered"
    h = history(spark, small)
    clustered.write_clustered(h, path)
    import glob

    ranges = []
    for f in glob.glob(f"{path}/run-*/data/*.parquet"):
        t = pq.read_table(f, columns=["listing_id", "date"]).to_pylist()
        if not t:
            continue
        keys = [(r["listing_id"], r["date"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert ranges and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert Counter(map(tuple, clustered.read_clustered(spark, path).collect())) == Counter(map(tuple, h.collect()))
    one = clustered.lookup_clustered(spark, path, 2140000000)
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, h.where("listing_id = 2140000000").collect()))


def test_second_lookup_writes_nothing(spark, small):
    from bookahead.plans import storage
    from bookahead.plans.workspace import work_dir
    from bookahead.sources.parquet_store import current_run

    path = work_dir(spark, small, "clustered_history")
    first = storage.lookup_listing_history(spark, small).collect()
    run = current_run(path)
    assert Counter(map(tuple, storage.lookup_listing_history(spark, small).collect())) == Counter(map(tuple, first))
    assert current_run(path) == run


def test_merge_is_idempotent_and_equals_full_history(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/calendar_rows.parquet")
    cutoff = dt.datetime(2019, 1, 1)
    table = history_table(spark, f"{scratch}/served")
    table.replace_partitions(cal.history_from_rows(rows.where(F.col("loaded_at") < cutoff)))
    batch = cal.history_from_rows(rows.where(F.col("loaded_at") >= cutoff))
    base_dirs = {e["dir"] for e in table.entries()}
    changes = merge_history(table, batch).count()
    v = table.version()
    # only changed keys were written: the earlier folders all stay, new ones are deltas
    assert base_dirs <= {e["dir"] for e in table.entries()}
    added = [e for e in table.entries() if e["dir"] not in base_dirs]
    assert added and all(e["kind"] == "delta" for e in added)
    assert spark.read.option("recursiveFileLookup", "true").parquet(
        *[f"{scratch}/served/{e['dir']}" for e in added]).count() == changes
    after_first = Counter(map(tuple, table.read().select("city", "listing_id", "date", "lead_time").collect()))
    merge_history(table, batch)
    assert table.version() == v
    full = Counter(map(tuple, cal.history_from_rows(rows).collect()))
    assert after_first == full


def test_refresh_touches_only_chosen_cities(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/calendar_rows.parquet")
    cutoff = dt.datetime(2019, 1, 1)
    table = history_table(spark, f"{scratch}/refreshed")
    before = cal.history_from_rows(rows.where(F.col("loaded_at") < cutoff))
    table.replace_partitions(before)
    dirs_before = {e["dir"] for e in table.entries() if e["city"] != "brenna"}
    refresh_cities(table, rows, ["brenna"])
    dirs_after = {e["dir"] for e in table.entries() if e["city"] != "brenna"}
    assert dirs_before == dirs_after
    got = table.read().select("city", "listing_id", "date", "lead_time")
    want = before.where("city <> 'brenna'").unionByName(cal.history_from_rows(rows).where("city = 'brenna'"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_many_merges_compact_and_keep_minimum(spark, scratch):
    import datetime as dt2

    table = history_table(spark, f"{scratch}/compacted")
    schema = "city string, listing_id bigint, date date, lead_time int"
    table.replace_partitions(spark.createDataFrame([("porto", 1, dt2.date(2019, 1, 1), 50)], schema))
    for lead in range(40, 28, -1):
        merge_history(table, spark.createDataFrame([("porto", 1, dt2.date(2019, 1, 1), lead),
                                                    ("porto", 1, dt2.date(2019, 1, 2), 60 - lead)], schema))
    deltas = [e for e in table.entries() if e["kind"] == "delta"]
    assert len(deltas) <= 8
    got = {(r.listing_id, r.date): r.lead_time for r in table.read().collect()}
    assert got == {(1, dt2.date(2019, 1, 1)): 29, (1, dt2.date(2019, 1, 2)): 20}


def test_of_two_simultaneous_commits_one_fails(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    table = history_table(spark, f"{scratch}/race")

    def commit(writer: int) -> bool:
        try:
            table._commit(1, [{"city": "x", "bucket": writer, "dir": "d", "kind": "base"}])
            return True
        except RuntimeError:
            return False

    with ThreadPoolExecutor(16) as pool:
        won = [w for w, done in enumerate(pool.map(commit, range(64))) if done]
    assert len(won) == 1 and [e["bucket"] for e in table.entries()] == won


def test_renaming_never_replaces_a_file(spark, scratch):
    fs, folder = filestore.filesystem(f"{scratch}/rename")
    for name in ("a", "b"):
        assert filestore.publish(fs, folder, name, [name.encode()])
    assert filestore.rename_new(spark, f"file:{folder}/a", f"file:{folder}/c")
    assert not filestore.rename_new(spark, f"file:{folder}/b", f"file:{folder}/c")
    assert filestore.read_first_line(fs, f"{folder}/c") == "a"


def test_lookups_by_either_key_open_few_files(spark, scratch):
    import glob

    from bookahead.sources import grid

    path = f"{scratch}/grid"
    rows = spark.range(40_000).selectExpr("id % 200 * 7 AS listing_id", "date_add(date'2019-01-01', cast(id div 200 as int)) AS date", "id AS lead_time")
    grid.write_grid(rows, path, ["listing_id", "date"])
    everything = len(glob.glob(f"{path}/run-*/data/**/*.parquet", recursive=True))
    day = dt.date(2019, 3, 1)
    for values, share, n in (({"listing_id": 70}, 8, 200), ({"date": day}, 8, 200), ({"listing_id": 70, "date": day}, 64, 1)):
        got = grid.lookup_grid(spark, path, **values)
        assert got.columns == rows.columns and got.count() == n
        scan = got._jdf.queryExecution().executedPlan().collectLeaves().head()
        files = scan.metrics().get("numFiles").get()
        got._jdf.queryExecution().toRdd().count()
        assert 0 < files.value() <= everything // share + 1
    grid.write_grid(rows.limit(0), path, ["listing_id", "date"])
    assert grid.lookup_grid(spark, path, listing_id=70).collect() == []
