import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.plans.layers import read_bronze
from tidewater.presets import HIST_SERIES, WHO_DAILY
from tidewater.sources.feeds import read_delivered_csv
from tidewater.sources.tables import Environment
from tests.fixtures import WHO_ROWS


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_csv_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-csv-")
    names = WHO_DAILY.column_names
    _write(os.path.join(folder, "a.csv"), names, WHO_ROWS[:5])
    reordered = list(reversed(names))
    _write(os.path.join(folder, "b.csv"), reordered, [tuple(reversed(r)) for r in WHO_ROWS[5:]])
    df = read_delivered_csv(spark, folder, WHO_DAILY)
    got = sorted(str(tuple(r)) for r in df.select(*names).collect())
    assert got == sorted(str(tuple(r)) for r in WHO_ROWS)
    files = {os.path.basename(r[0]) for r in df.select("source_file").distinct().collect()}
    assert files == {"a.csv", "b.csv"}
    assert df.where(F.col("received_at").isNull()).count() == 0
    # padding kept, NULL name kept
    assert df.where(F.col("Country").isNull()).count() == 1


def test_many_csv_folders_are_listed_by_few_tasks(spark):
    folder, tracker = tempfile.mkdtemp(prefix="tidewater-csv-"), spark.sparkContext.statusTracker()
    for delivery in range(80):
        os.makedirs(f"{folder}/{delivery}")
        _write(f"{folder}/{delivery}/a.csv", WHO_DAILY.column_names, WHO_ROWS[:1])
    before = set(tracker.getJobIdsForGroup(None))
    lines = read_delivered_csv(spark, folder, WHO_DAILY)
    stages = [tracker.getStageInfo(stage) for job in set(tracker.getJobIdsForGroup(None)) - before for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * spark.sparkContext.defaultParallelism
    assert lines.count() == 80


def _feeds_as_csv(folder, who_header=None):
    """One file of each feed, with values that are awkward in CSV."""
    who = [(d, c, name if name is None else name + tail, r, *n)
           for (d, c, name, r, *n), tail in zip(WHO_ROWS, [' "q", x', "\nnext line", "  "] + [""] * 7)]
    for feed, header, rows in (("who_daily", who_header or WHO_DAILY.column_names, who), ("hist_series", HIST_SERIES.column_names, [])):
        os.makedirs(os.path.join(folder, feed, "2025"), exist_ok=True)
        _write(os.path.join(folder, feed, "2025", f"{'long' * 50}.csv"), header, rows)
    return who


def test_refresh_from_csv_lands_every_value(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-csv-")
    who = _feeds_as_csv(folder)
    root = tempfile.mkdtemp(prefix="tidewater-root-")
    golden = jobs.refresh_from_csv(spark, folder, root, "fromcsv")
    assert golden.agg(F.sum("final_new_cases")).first()[0] == sum(r[4] or 0 for r in WHO_ROWS)
    bronze = read_bronze(spark, Environment(root, "fromcsv"), WHO_DAILY)
    assert sorted(map(repr, (tuple(r) for r in bronze.select(*WHO_DAILY.column_names).collect()))) == sorted(map(repr, who))


@pytest.mark.parametrize("header", [
    WHO_DAILY.column_names[:-1], [*WHO_DAILY.column_names, "extra"], ["day", *WHO_DAILY.column_names[1:]],
    [*WHO_DAILY.column_names[:-1], "Country"], ["2024-01-01", "US", "United States", "AMR", "1", "1", "0", "0"]])
def test_a_wrong_header_is_named_and_nothing_is_written(spark, header):
    folder = tempfile.mkdtemp(prefix="tidewater-csv-")
    _feeds_as_csv(folder, header)
    root = tempfile.mkdtemp(prefix="tidewater-root-")
    with pytest.raises(ValueError, match="who_daily/2025/long"):
        jobs.refresh_from_csv(spark, folder, root, "badcsv")
    assert os.listdir(root) == []
