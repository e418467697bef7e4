"""Feed outages while responses arrive in any order, against a look at all of them at once."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

from slotcast.sources.raw import land_raw
from slotcast.streaming.outages import feed_outages, start_feed_outages

SCHEMA = "pull_id long, location_id long, fetched_at timestamp, landed_at timestamp, status int, body string"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LONGEST = dt.timedelta(hours=36)


def _expected(rows):
    newest, out = max(r[2] for r in rows), set()
    for place in {r[1] for r in rows}:
        good = sorted({r[2] for r in rows if r[1] == place and r[4] == 200})
        for start, end in zip(good, [*good[1:], None]):
            if (end or newest) - start > LONGEST:
                failed = {r[0] for r in rows if r[1] == place and r[4] != 200 and r[2] > start and (end is None or r[2] < end)}
                out.add((place, start, end, len(failed)))
    return out


def test_late_successes_shorten_split_and_remove_outages(spark, scratch):
    draw = random.Random(11)
    rows = []
    for pull in range(400):
        place = draw.randint(1, 8)
        at = START + dt.timedelta(hours=draw.randint(0, 900 if place < 7 else 100))
        status = draw.choice([200, 500, None] if place < 8 else [500, None])
        rows.append((pull, place, at, at, status, None))
    exact = [(1000 + i, 20, START + dt.timedelta(hours=h), START, 200, None) for i, h in enumerate((0, 36, 73))]
    rows = [*rows, *exact, *draw.sample(rows, 40)]
    draw.shuffle(rows)
    out = os.path.join(scratch, uuid.uuid4().hex)
    for done in (1, 60, 200, 300, len(rows)):  # the stream stops and resumes, and is asked in between
        land_raw(spark.createDataFrame(rows[len(seen):done] if done > 1 else rows[:1], SCHEMA), f"{out}/landing", "3h")
        seen = rows[:done]
        start_feed_outages(spark, f"{out}/landing", f"{out}/log", f"{out}/checkpoint").awaitTermination()
        got = {(r.location_id, r.outage_start.astimezone(dt.timezone.utc),
                r.outage_end and r.outage_end.astimezone(dt.timezone.utc), r.failed_fetches)
               for r in feed_outages(spark, f"{out}/log").collect()}
        assert got == _expected(seen)
