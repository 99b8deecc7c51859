"""Deletion delays and posting sessions against plain-Python results, across a restart; all messages are made up for the test."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from tidewatch.sources import schemas
from tidewatch.streaming import jobs

START = datetime(2020, 2, 3, tzinfo=timezone.utc)


def written(ts: datetime) -> str:
    return ts.strftime("%a %b %d %H:%M:%S +0000 %Y")


def test_delays_and_sessions_after_a_restart(spark, tmp_path):
    rng = random.Random(0)
    posts = {i: (rng.choice([1, 2, 3, None]), START + timedelta(minutes=10 * rng.randint(0, 300))) for i in range(150)}
    posts |= {200: (9, START), 201: (9, START + timedelta(minutes=30)), 202: (9, START + timedelta(minutes=60, seconds=1))}
    messages = [json.dumps({"id": i, "created_at": written(ts), "user": {"id": user}}) for i, (user, ts) in posts.items()]
    messages.append(json.dumps({"id": 300, "created_at": "never", "user": {"id": 1}}))
    deleted = defaultdict(list)
    for i in (*range(0, 150, 7), 0, 300, 999):
        at = int(START.timestamp() * 1000) + rng.randint(-5_000_000, 90_000_000)
        deleted[i].append(at)
        messages.append(json.dumps({"delete": {"status": {"id": i}, "timestamp_ms": str(at)}}))
    messages.append(json.dumps({"delete": {"status": {"id": 1}, "timestamp_ms": "soon"}}))
    messages += rng.choices(messages, k=40) + ["", "{broken"]
    rng.shuffle(messages)
    folder = tmp_path / "stream_messages.parquet"
    for first in (0, len(messages) // 2):
        part = messages[first : first + len(messages) // 2 + (first > 0)]
        rows = [(first + i, START.replace(tzinfo=None), m) for i, m in enumerate(part)]
        spark.createDataFrame(rows, schemas.STREAM_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        delays = jobs.stream_deletion_delays(spark, str(tmp_path))
        sessions = jobs.stream_posting_sessions(spark, str(tmp_path))

    got = {r.tweet_id: (r.deleted_at.timestamp() * 1000, r.stood_ms) for r in delays.collect()}
    assert got == {i: (min(at), min(at) - int(posts[i][1].timestamp() * 1000)) for i, at in deleted.items() if i in posts}

    want = set()
    for user in {u for u, _ in posts.values()} - {None}:
        run: list[datetime] = []
        for ts in [*sorted(ts for u, ts in posts.values() if u == user), datetime.max.replace(tzinfo=timezone.utc)]:
            if run and ts - run[-1] > timedelta(minutes=30):
                want.add((user, run[0].timestamp(), run[-1].timestamp(), len(run)))
                run = []
            run.append(ts)
    rows = sessions.collect()
    assert len(rows) == len(want) and {(r.user_id, r.started_at.timestamp(), r.ended_at.timestamp(), r.posts) for r in rows} == want
