import datetime as dt
import os
import shutil
import tempfile

import pytest

from tidewater.operators.periods import to_periods
from tidewater.plans import layers
from tidewater.presets import COVID, WHO_DAILY
from tidewater.sources.tables import Environment, read_layer, stored_versions
from tidewater.streaming import jobs as sj
from tidewater.streaming.rankings import stream_top_changes
from tests.fixtures import approx_rows, hist_lines, who_lines


def _drop(spark, folder, df, n):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"d{n:03d}"))


def test_stream_rollup_and_layers_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="tw-stream-")
    who_dir, hist_dir = os.path.join(root, "in_who"), os.path.join(root, "in_hist")
    env = Environment(os.path.join(root, "tables"), "live")
    t0 = dt.datetime(2025, 1, 1)
    who = [who_lines(spark, source_file=f"w{i}", received_at=t0 + dt.timedelta(days=i)) for i in range(3)]
    hist = [hist_lines(spark, source_file=f"h{i}", received_at=t0 + dt.timedelta(days=i)) for i in range(2)]
    _drop(spark, who_dir, who[0], 0)
    _drop(spark, hist_dir, hist[0], 0)
    sj.stream_rollup(spark, who_dir, WHO_DAILY, env)
    sj.stream_layers(spark, {"who_daily": who_dir, "hist_series": hist_dir}, env)
    # more deliveries arrive; the jobs restart from their saved progress
    _drop(spark, who_dir, who[1], 1)
    _drop(spark, who_dir, who[2], 2)
    _drop(spark, hist_dir, hist[1], 1)
    sj.stream_rollup(spark, who_dir, WHO_DAILY, env)
    sj.stream_layers(spark, {"who_daily": who_dir, "hist_series": hist_dir}, env)
    all_who = who[0].unionByName(who[1]).unionByName(who[2])
    all_hist = hist[0].unionByName(hist[1])
    want = to_periods(all_who, WHO_DAILY, COVID.aliases)
    got = sj.current_rows(spark, env, "silver", "who_monthly_rollup")
    assert approx_rows(got.collect()) == approx_rows(want.collect())
    g = sj.current_rows(spark, env, "golden", COVID.golden_table)
    want_g = layers.golden({"who_daily": all_who, "hist_series": all_hist})
    assert approx_rows(g.select(*want_g.columns).collect()) == approx_rows(want_g.collect())
    # stopped after writing the last batch but before Spark noted it: the batch is replayed
    for folder, _, names in os.walk(os.path.join(root, "tables")):
        if os.path.basename(folder) == "commits":
            last = max(int(n) for n in names if n.isdigit())
            for name in (str(last), f".{last}.crc"):
                os.remove(os.path.join(folder, name))
    sj.stream_rollup(spark, who_dir, WHO_DAILY, env)
    sj.stream_layers(spark, {"who_daily": who_dir, "hist_series": hist_dir}, env)
    got = sj.current_rows(spark, env, "silver", "who_monthly_rollup")
    assert approx_rows(got.collect()) == approx_rows(want.collect())
    g = sj.current_rows(spark, env, "golden", COVID.golden_table)
    assert approx_rows(g.select(*want_g.columns).collect()) == approx_rows(want_g.collect())


def test_stream_ingest_lands_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="tw-stream-")
    src = os.path.join(root, "in")
    env = Environment(os.path.join(root, "tables"), "live")
    _drop(spark, src, who_lines(spark, source_file="a"), 0)
    sj.stream_ingest(spark, src, WHO_DAILY, env)
    _drop(spark, src, who_lines(spark, source_file="b"), 1)
    sj.stream_ingest(spark, src, WHO_DAILY, env)
    sj.stream_ingest(spark, src, WHO_DAILY, env)
    assert read_layer(spark, env, "bronze", WHO_DAILY.bronze_table).count() == 20


WAITING = {
    "who_covid_daily": lambda spark, who, hist, env: sj.stream_ingest(spark, who, WHO_DAILY, env),
    "who_daily_validated_stream": lambda spark, who, hist, env: sj.stream_quarantine(spark, who, env),
    "covid_summary_by_country": lambda spark, who, hist, env: sj.stream_layers(spark, {"who_daily": who, "hist_series": hist}, env),
    "who_current_by_day": lambda spark, who, hist, env: sj.stream_current(spark, who, env),
    "who_surge_alerts": lambda spark, who, hist, env: sj.stream_surges(spark, who, env),
    "who_surges_by_region": lambda spark, who, hist, env: sj.stream_surges(spark, who, env),
    "who_monthly_rollup": lambda spark, who, hist, env: sj.stream_rollup(spark, who, WHO_DAILY, env),
    "top_change_log": lambda spark, who, hist, env: stream_top_changes(spark, who, env),
}


@pytest.mark.parametrize("table", WAITING)
def test_small_files_that_wait_are_one_batch(spark, table):
    root = tempfile.mkdtemp(prefix="tw-stream-")
    env = Environment(os.path.join(root, "tables"), "waiting")
    for feed, lines in (("who", who_lines), ("hist", hist_lines)):
        lines(spark).coalesce(1).crossJoin(spark.range(7)).drop("id").coalesce(1).write.option("maxRecordsPerFile", 1).parquet(os.path.join(root, feed))
    WAITING[table](spark, os.path.join(root, "who"), os.path.join(root, "hist"), env)
    versions = {layer: stored_versions(spark, env, layer, table) for layer in ("bronze", "silver", "golden")}
    assert sum(map(len, versions.values())) == 1


def test_many_folders_are_listed_by_few_tasks(spark):
    folder, tracker = tempfile.mkdtemp(prefix="tw-stream-"), spark.sparkContext.statusTracker()
    rows = who_lines(spark).limit(1).crossJoin(spark.range(80).withColumnRenamed("id", "delivery"))
    rows.coalesce(1).write.partitionBy("delivery").parquet(f"{folder}/in")
    env, before = Environment(f"{folder}/tables", "listed"), set(tracker.getJobIdsForGroup(None))
    assert sj.arrivals(spark, f"{folder}/in", WHO_DAILY).isStreaming
    listed = [tracker.getStageInfo(stage).numTasks for job in set(tracker.getJobIdsForGroup(None)) - before for stage in tracker.getJobInfo(job).stageIds]
    assert listed and max(listed) <= 4 * spark.sparkContext.defaultParallelism
    sj.stream_ingest(spark, f"{folder}/in", WHO_DAILY, env)
    assert read_layer(spark, env, "bronze", WHO_DAILY.bronze_table).count() == 80


def test_late_lines_withdraw_regional_surges(spark):
    root = tempfile.mkdtemp(prefix="tw-stream-")
    src, env = os.path.join(root, "in"), Environment(os.path.join(root, "tables"), "surges")

    def line(day, cases, region="AMR", name="Peru"):
        return (f"2024-01-{day:02d}", "PE", name, region, cases, None, None, None)

    quiet = [line(day, 10, name=name) for day in range(1, 5) for name in ("Peru", "Chile")]
    surges = [line(5, 150), line(5, 50, "EUR"), line(5, 400, None, "Chile")]
    _drop(spark, src, who_lines(spark, quiet + surges), 0)
    sj.stream_surges(spark, src, env)
    regions = sj.current_rows(spark, env, "golden", "who_surges_by_region").select("region", "alerting_places", "new_cases")
    assert {tuple(r) for r in regions.collect()} == {("AMR", 1, 200), ("EUR", 1, 200), (None, 1, 400)}
    _drop(spark, src, who_lines(spark, [line(4, 90000)]), 1)  # Peru's baseline was higher after all
    sj.stream_surges(spark, src, env)
    regions = sj.current_rows(spark, env, "golden", "who_surges_by_region").where("day = '2024-01-05'")
    assert [tuple(r) for r in regions.select("region", "new_cases").collect()] == [(None, 400)]


DAILY = {
    "who_current_by_day": (sj.stream_current, "silver", "New_cases"),
    "who_surge_alerts": (sj.stream_surges, "golden", "daily_new_cases"),
    "who_surges_by_region": (sj.stream_surges, "golden", "new_cases"),
}


@pytest.mark.parametrize("table", DAILY)
def test_daily_streams_keep_tables_only_and_count_replayed_batches_once(spark, table):
    job, layer, cases = DAILY[table]
    root = tempfile.mkdtemp(prefix="tw-stream-")
    src, env = os.path.join(root, "in"), Environment(os.path.join(root, "tables"), "daily")
    lines = [(f"2024-01-{day:02d}", "PE", "Peru", "AMR", 10 if day < 31 else 150, None, None, None) for day in range(27, 32)]
    t0 = dt.datetime(2025, 1, 1)
    _drop(spark, src, who_lines(spark, lines, received_at=t0), 0)
    job(spark, src, env)
    _drop(spark, src, who_lines(spark, [("2024-01-31", "PE", "Peru", "AMR", 200, None, None, None)], received_at=t0 + dt.timedelta(days=1)), 1)
    job(spark, src, env)
    want = {"who_current_by_day": 200}.get(table, 350)
    found = []
    for replayed in (False, True):
        if replayed:  # stopped after writing the last batch but before Spark noted it
            for folder, _, names in os.walk(env.root):
                if os.path.basename(folder) == "commits":
                    last = max(int(n) for n in names if n.isdigit())
                    for name in (str(last), f".{last}.crc"):
                        os.remove(os.path.join(folder, name))
            job(spark, src, env)
        found.append([r[0] for r in sj.current_rows(spark, env, layer, table).where("day = '2024-01-31'").select(cases).collect()])
    assert found == [[want], [want]]
    assert not any(os.path.basename(folder) == "state" for folder, _, _ in os.walk(env.root))


def test_layers_take_in_files_with_any_name_and_read_only_their_own_feed(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tw-stream-")
    env, folders = Environment(os.path.join(root, "tables"), "named"), {"who_daily": f"{root}/who", "hist_series": f"{root}/hist"}
    _drop(spark, folders["who_daily"], who_lines(spark), 0)
    _drop(spark, folders["hist_series"], hist_lines(spark), 0)
    file = next(f for f in os.listdir(f"{root}/who/d000") if f.endswith(".parquet"))
    shutil.copy(f"{root}/who/d000/{file}", f"{root}/who/a {{b,c}}%20+[1].parquet")
    seen, take_in = {}, sj.take_in
    monkeypatch.setattr(sj, "take_in", lambda spark, lines, *rest: (seen.update({f: df.inputFiles() for f, df in lines.items()}), take_in(spark, lines, *rest)))
    sj.stream_layers(spark, folders, env)
    assert {feed: len(files) for feed, files in seen.items()} == {"who_daily": 2, "hist_series": 1}
    assert read_layer(spark, env, "bronze", WHO_DAILY.bronze_table).count() == 2 * who_lines(spark).count()


def test_layers_list_landed_files_without_reading_their_lines(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tw-stream-")
    env, folders = Environment(os.path.join(root, "tables"), "listedfiles"), {"who_daily": f"{root}/who", "hist_series": f"{root}/hist"}
    _drop(spark, folders["who_daily"], who_lines(spark), 0)
    _drop(spark, folders["who_daily"], who_lines(spark, []), 1)  # a file without lines
    _drop(spark, folders["hist_series"], hist_lines(spark), 0)
    queries, run = [], sj.run
    monkeypatch.setattr(sj, "run", lambda *given: queries.append(run(*given)))
    sj.stream_layers(spark, folders, env)
    assert sum(progress["numInputRows"] for progress in queries[0].recentProgress) == 3
    assert approx_rows(layers.read_bronze(spark, env, WHO_DAILY).drop("_ingested_at").collect()) == approx_rows(who_lines(spark).drop("received_at").collect())
