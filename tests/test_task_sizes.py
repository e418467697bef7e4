"""Jobs over the whole history give each task a bounded number of rows, however well these compress."""

from __future__ import annotations

import pytest

from rows import history, history_row, t
from slotcast.operators import analytics, maintenance, vintages

JOBS = [analytics.forecast_revisions, vintages.vintage_sequence, maintenance.compact, maintenance.archive]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_more_rows_make_more_tasks(spark, monkeypatch, job):
    rows = history(spark, [history_row(place, t(f"2024-03-10 {hour:02d}:00"), t(f"2024-03-0{pull} 20:00"), 10 * place + pull)
                           for place in range(20) for hour in range(1, 24, 3) for pull in (1, 2, 3, 3)])
    want = sorted(map(tuple, job(rows).collect()))
    monkeypatch.setattr(vintages, "ROWS_PER_TASK", rows.count() // 20)
    got = job(rows)
    assert got.rdd.getNumPartitions() >= 20
    assert sorted(map(tuple, got.collect())) == want
