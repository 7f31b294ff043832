"""Each job with reference SQL returns the same multiset of rows as the SQL."""

from __future__ import annotations

import pytest

from moodcast.plans import feed, history, models, ticks
from moodcast.streaming import live
from moodcast.plans import sql as reference
from tests.helpers import diff, duck_rows, spark_rows

JOBS = {}
for module in (history, feed, ticks, models, live):
    for name in reference.names():
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            JOBS[name] = fn


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(reference.load(name), data_dir, cols)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)
