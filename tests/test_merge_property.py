"""Property: merging a batch of landings at once equals merging them one at
a time in fetch order, checked against a plain Python model."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seisflow.operators.merge import rows_to_insert

BASE = dt.datetime(2024, 3, 1)
SCHEMA = (
    "earthquake_id string, time timestamp, magnitude double, window_start timestamp, "
    "window_end timestamp, fetched_at timestamp"
)

row = st.tuples(
    st.sampled_from(["a", "b", "c"]),          # id
    st.integers(0, 2),                         # time slot
    st.sampled_from([2.0, 3.5, 5.0]),          # magnitude
    st.integers(0, 3),                         # landing
)


def _as_rows(spec):
    out = []
    for eid, slot, mag, landing in spec:
        ws = BASE + dt.timedelta(days=landing % 2)
        fetched = BASE + dt.timedelta(days=2 + landing)   # one fetch time per landing
        out.append((eid, BASE + dt.timedelta(hours=slot), mag, ws, ws + dt.timedelta(days=1), fetched))
    return out


def _model(stored, source):
    """Insert landing by landing in fetch order; keys already stored add nothing."""
    keys = {(r[0], r[1]) for r in stored}
    added = []
    for fetched in sorted({r[5] for r in source}):
        landing = [r for r in source if r[5] == fetched]
        new = [r for r in landing if (r[0], r[1]) not in keys]
        added += new
        keys |= {(r[0], r[1]) for r in new}
    return Counter((r[0], r[1], r[2]) for r in added)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=st.lists(row, min_size=0, max_size=14), stored=st.lists(row, min_size=0, max_size=4))
def test_batch_merge_equals_landings_in_order(spark, source, stored):
    src_rows, tgt_rows = _as_rows(source), _as_rows(stored)
    src = spark.createDataFrame(src_rows, SCHEMA)
    tgt = spark.createDataFrame(tgt_rows, SCHEMA)
    got = Counter((r.earthquake_id, r.time, r.magnitude) for r in rows_to_insert(src, tgt).collect())
    assert got == _model(tgt_rows, src_rows)
