"""Newest-vintage rules, the slot-time join-back, and their laws."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rows import history, history_row, t
from slotcast.operators.vintages import join_back_latest, latest_vintage
from slotcast.schemas import HISTORY_COLUMNS


def _keyset(df, cols=("location_id", "dates", "pull_id")):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_other_locations_never_compete(spark):
    # Two locations share a slot and a retrieval second.
    rows = [history_row(1, t("2024-03-10 07:00"), t("2024-03-10 01:00"), 10),
            history_row(2, t("2024-03-10 07:00"), t("2024-03-10 01:00"), 20)]
    assert _keyset(latest_vintage(history(spark, rows))) == [
        (1, t("2024-03-10 07:00"), 10), (2, t("2024-03-10 07:00"), 20)]
    # The slot-time join-back keeps both, whatever the location.
    assert len(join_back_latest(history(spark, rows)).collect()) == 2


def test_join_back_drops_older_vintages_of_a_location(spark):
    rows = [history_row(1, t("2024-03-10 07:00"), t("2024-03-09 01:00"), 10),
            history_row(2, t("2024-03-10 07:00"), t("2024-03-10 01:00"), 20)]
    assert _keyset(join_back_latest(history(spark, rows))) == [(2, t("2024-03-10 07:00"), 20)]
    assert len(latest_vintage(history(spark, rows)).collect()) == 2


def test_ties_go_to_the_greatest_pull_and_copies_count_once(spark):
    slot, at = t("2024-03-10 07:00"), t("2024-03-10 01:00")
    rows = [history_row(1, slot, at, 10), history_row(1, slot, at, 11),
            history_row(1, slot, at, 11), history_row(1, slot, t("2024-03-09 01:00"), 12)]
    h = history(spark, rows)
    assert _keyset(latest_vintage(h)) == [(1, slot, 11)]
    assert _keyset(latest_vintage(h, ties="all")) == [(1, slot, 10), (1, slot, 11)]


def test_as_of_ignores_later_vintages(spark):
    slot = t("2024-03-10 07:00")
    rows = [history_row(1, slot, t("2024-03-10 01:00"), 10),
            history_row(1, slot, t("2024-03-10 13:00"), 11)]
    got = latest_vintage(history(spark, rows), as_of=t("2024-03-10 12:00"))
    assert _keyset(got) == [(1, slot, 10)]


_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 3), st.integers(0, 4), st.integers(1, 6)),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(_rows)
def test_laws_of_latest_vintage(spark, spec):
    # Pull ids fix location and retrieval time, as they do in a real history.
    rows = [history_row(loc, t(f"2024-03-10 {1 + 3 * s:02d}:00"),
                        t(f"2024-03-09 {p % 5:02d}:00"), 100 * loc + p,
                        temperature=280.0 + p + s) for loc, s, _, p in spec]
    h = history(spark, rows)
    once = sorted(map(tuple, latest_vintage(h).select(*HISTORY_COLUMNS).collect()))
    # Repeated loads and row order change nothing; applying it twice changes nothing.
    doubled = history(spark, list(reversed(rows)) + rows)
    assert sorted(map(tuple, latest_vintage(doubled).select(*HISTORY_COLUMNS).collect())) == once
    twice = latest_vintage(latest_vintage(h)).select(*HISTORY_COLUMNS)
    assert sorted(map(tuple, twice.collect())) == once
    # Keeping the greatest pull of every tie gives the one-row answer.
    ties = latest_vintage(h, ties="all")
    best = ties.groupBy("location_id", "dates").agg({"pull_id": "max"}).collect()
    assert sorted((r[0], r[1], r[2]) for r in best) == _keyset(latest_vintage(h))


def test_all_ties_equal_the_join_back_keyed_by_location(spark, sf001):
    from slotcast.operators.vintages import latest_by_join, max_retrieval
    from slotcast.sources.tables import Tables
    h = Tables(spark, sf001).history
    maxima = max_retrieval(h).withColumnRenamed("max_retrieval_time", "retrieval_time")
    joined = latest_by_join(h, maxima, on=["location_id", "dates", "retrieval_time"]).distinct()
    assert sorted(map(tuple, joined.collect())) == sorted(
        map(tuple, latest_vintage(h, ties="all").collect()))
