"""Versions of observations and daily precipitation against plain searches."""

import datetime as dt
from itertools import combinations

import pandas as pd
import pytest

import brute
from obsflow.plans import jobs

LOW = dt.datetime.min


def records(d):
    found = []
    for r in pd.read_parquet(f"{d}/log_records.parquet").itertuples():
        record = brute.parse_record(r.value)
        if record is not None:
            found.append(record | {"at": (r.timestamp.to_pydatetime().replace(tzinfo=None), r.partition, r.offset)})
    return found


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_versions_as_known_at_each_time(spark, request, which):
    d = request.getfixturevalue(which)
    groups = {}
    for r in records(d):
        key = (r["wigos_id"], r["observed_property"], r["phenomenon_time"])
        if None not in key:
            groups.setdefault(key, []).append(r)
    want = set()
    for key, rows in groups.items():
        spans = []
        for time in sorted({r["at"][0] for r in rows}):
            upto = [r for r in rows if r["at"][0] <= time]
            latest = max(r["notification_pubtime"] or LOW for r in upto)
            known = min((r for r in upto if (r["notification_pubtime"] or LOW) == latest), key=lambda r: r["at"])
            value = (known["observed_value"], known["observed_unit"])
            if not spans or spans[-1][1] != value:
                spans.append((time, value, known["notification_data_id"]))
        ends = [s[0] for s in spans[1:]] + [None]
        want |= {(*key, s[0], end, *s[1], s[2]) for s, end in zip(spans, ends)}
    rows = [tuple(r) for r in jobs.observation_versions(spark, d).collect()]
    assert len(rows) == len(want) and set(rows) == want and len(want) > len(groups)


def best_total(periods):
    """The greatest sum of amounts of periods without overlaps, by trying all sets."""
    best = 0.0
    for n in range(1, len(periods) + 1):
        for some in combinations(sorted(periods), n):
            if all(a[1] <= b[0] for a, b in zip(some, some[1:])):
                best = max(best, sum(p[2] for p in some))
    return best
