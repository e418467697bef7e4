"""Storage boundaries: raw landing, CSV load and export, versions, appends, merges."""

from __future__ import annotations

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rows import history, history_row, t
from slotcast.operators.maintenance import compact, merge_current
from slotcast.operators.vintages import latest_vintage
from slotcast.plans import storage
from slotcast.schemas import HISTORY_COLUMNS, PULLS
from slotcast.sources import csvio, keyed, raw
from slotcast.sources.history import current_version, read_current, read_history, write_version
from slotcast.sources.tables import Tables


def _bag(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


@pytest.fixture()
def out(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def test_raw_landing_round_trip_keeps_every_row_and_body(spark, sf001, out):
    t_ = Tables(spark, sf001)
    raw.land_raw(t_.pulls, out, "3h")
    raw.land_raw(t_.daily_pulls, out, "daily")
    raw.land_raw(t_.pulls.limit(3), out, "3h")
    back = raw.read_landed(spark, out)
    want = (_bag(t_.pulls) + _bag(t_.daily_pulls) + _bag(t_.pulls.limit(3)))
    assert sorted(_bag(back, PULLS.fieldNames()), key=repr) == sorted(want, key=repr)
    assert set(r.feed for r in back.select("feed").distinct().collect()) == {"3h", "daily"}
    assert os.path.isdir(os.path.join(out, "feed=3h"))


def test_csv_load_is_the_same_multiset(spark, data_root, out):
    base = os.path.join(data_root, "odd")
    got = storage.load_history_from_csv(spark, base, out)
    assert _bag(got) == _bag(Tables(spark, base).history.select(*HISTORY_COLUMNS))


def test_malformed_csv_loads_nothing(spark, sf0001, out):
    h = Tables(spark, sf0001).history
    csvio.write_clean(h, f"{out}/csv")
    # A made-up bad row: text where an integer column belongs.
    with open(f"{out}/csv/part-bad.csv", "w") as f:
        f.write(",".join(HISTORY_COLUMNS) + "\n")
        f.write("1,2024-03-10 07:00:00,290.0,290.0,289.0,291.0,high,1010,990,60,Rain,x,1,"
                "2.0,3,4.0,10000,0.1,0.0,2024-03-10 01:00:00,5\n")
    with pytest.raises(Exception):
        csvio.load_history(spark, f"{out}/csv", f"{out}/table")
    assert not glob.glob(f"{out}/table/slot_date=*/*.parquet")


def test_export_has_header_crlf_and_two_decimals(spark, sf001, out):
    back = storage.export_report_csv(spark, sf001, out)
    files = sorted(glob.glob(f"{out}/outlook/part-*.csv"))
    text = open(files[0], newline="").read()
    assert text.startswith("user_id,location_id,temperature,feels_like,pop,")
    assert "\r\n" in text and "\n" not in text.replace("\r\n", "")
    report = storage.reports.outlook_report(spark, sf001)
    want = csvio.to_report_decimals(report)
    assert _bag(back) == _bag(want)
    assert dict(back.dtypes)["temperature"] == "decimal(8,2)"


def test_compaction_removes_copies_and_is_idempotent(spark, data_root, out):
    base = os.path.join(data_root, "odd")
    once = storage.compact_history(spark, base, f"{out}/a")
    assert once.count() == once.dropDuplicates(["pull_id", "dates"]).count()
    assert _bag(once) == _bag(Tables(spark, base).history.select(*HISTORY_COLUMNS).distinct())
    first = current_version(spark, f"{out}/a")
    write_version(compact(read_current(spark, f"{out}/a")).withColumn(
        "slot_date", F.to_date("dates")), f"{out}/a")
    assert current_version(spark, f"{out}/a") != first
    assert _bag(read_current(spark, f"{out}/a").select(*HISTORY_COLUMNS)) == _bag(once)


def test_merge_never_lets_an_older_vintage_win(spark):
    slot = t("2024-03-10 07:00")
    current = history(spark, [history_row(1, slot, t("2024-03-10 03:00"), 20, temperature=300.0)])
    older = history(spark, [history_row(1, slot, t("2024-03-09 03:00"), 10, temperature=280.0)])
    newer = history(spark, [history_row(1, slot, t("2024-03-10 06:00"), 30, temperature=290.0)])
    assert [r.pull_id for r in merge_current(current, older).collect()] == [20]
    merged = merge_current(current, newer)
    assert [r.pull_id for r in merged.collect()] == [30]
    assert _bag(merge_current(merged, newer)) == _bag(merged)
    assert _bag(merge_current(merge_current(current, newer), older)) == _bag(
        merge_current(merge_current(current, older), newer))


def test_merge_rewrites_only_touched_dates_and_survives_a_failure(spark, out, monkeypatch):
    old = [history_row(1, t(f"2024-03-1{d} 07:00"), t("2024-03-09 20:00"), 5) for d in range(3)]
    keyed.merge_rows(spark, out, history(spark, old))
    before = set(keyed.read_keyed(spark, out).inputFiles())
    newer = history_row(1, t("2024-03-11 07:00"), t("2024-03-10 20:00"), 6, temperature=300.0)
    older = history_row(1, t("2024-03-11 07:00"), t("2024-03-08 20:00"), 9, temperature=200.0)
    with monkeypatch.context() as broken:
        broken.setattr(keyed, "write_version", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            keyed.merge_rows(spark, out, history(spark, [newer]))
    assert set(keyed.read_keyed(spark, out).inputFiles()) == before
    for _ in range(2):
        keyed.merge_rows(spark, out, history(spark, [newer, older]))
    after = set(keyed.read_keyed(spark, out).inputFiles())
    assert len(before & after) == 2 and len(after) == 3
    assert _bag(keyed.read_keyed(spark, out)) == _bag(history(spark, [old[0], newer, old[2]]))


def test_empty_text_and_nulls_stay_apart_in_csv(spark, out):
    rows = history(spark, [history_row(1, t("2024-03-10 07:00"), t("2024-03-09 20:00"), 5, weather_description=text)
                           for text in ("", None, " a, \"b\"\nc ", "x\r\ny", "null")])
    csvio.write_clean(rows, f"{out}/clean")
    assert _bag(csvio.read_clean(spark, f"{out}/clean")) == _bag(rows)
    report = rows.select("location_id", "weather_description", "dates")
    csvio.export_report(report, f"{out}/report", order=["dates"])
    assert _bag(csvio.read_report(spark, f"{out}/report", report.schema)) == _bag(report)


def test_files_without_pull_ids_load_as_copies(spark, data_root, out):
    base = os.path.join(data_root, "odd")
    loaded = storage.load_clean_csv_without_pull_id(spark, base, out)
    columns = csvio.HISTORY_FILE.fieldNames()
    assert _bag(loaded, columns) == _bag(Tables(spark, base).history, columns)
    assert loaded.filter("pull_id is null").isEmpty()
    once = loaded.distinct().count()
    assert once == loaded.select(*columns).distinct().count() == loaded.select("pull_id").distinct().count()
    csvio.load_history(spark, f"{out}/clean_csv", f"{out}/history", pull_ids=False)
    assert read_history(spark, f"{out}/history").select(*HISTORY_COLUMNS).distinct().count() == once


@pytest.mark.parametrize("load, columns", [
    (storage.load_history_from_csv, HISTORY_COLUMNS),
    (storage.load_clean_csv_without_pull_id, csvio.HISTORY_FILE.fieldNames())], ids=["pull_ids", "no_pull_ids"])
def test_clean_files_stay_small_enough_for_one_task(spark, out, monkeypatch, load, columns):
    rows = history(spark, [history_row(k, t("2024-03-10 07:00"), t("2024-03-09 20:00"), k) for k in range(1000)])
    rows.write.parquet(f"{out}/tables/forecast_history.parquet")
    monkeypatch.setattr(csvio, "ROWS_PER_FILE", 50)
    assert _bag(load(spark, f"{out}/tables", f"{out}/load"), columns) == _bag(rows, columns)
    assert len(glob.glob(f"{out}/load/clean_csv/part-*.csv")) >= 20
