"""The revision merge against a brute-force reading of its rule, on generated records."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.revisions import RUNS_TABLE_COLUMNS, merge_revisions
from paddock.plans import runs_table
from paddock.sources.schemas import RUN_COLUMNS
from tests.builders import rows

DATES = [None, "20200101", "20200105", "20200110", "20200201"]
KINDS = ["0", "4", "5", "7"]

record = st.fixed_dictionaries(
    {
        "umaban": st.sampled_from(["01", "02", "03"]),
        "data_sakusei_nengappi": st.sampled_from(DATES),
        "data_kubun": st.sampled_from(KINDS),
        "kakutei_chakujun": st.sampled_from(["01", "02", "05", "1", None]),
        "feed": st.booleans(),
    }
)


def _unambiguous(recs):
    """Keep one record per (run, date, source, kind), so no two different
    records tie on every rule (the rule lets such ties go either way)."""
    seen, out = set(), []
    for r in recs:
        k = (r["umaban"], r["data_sakusei_nengappi"], r["feed"], r["data_kubun"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _full(r):
    base = {"kaisai_nen": "2020", "kaisai_tsukihi": "0105", "keibajo_code": "05", "race_bango": "01", "ketto_toroku_bango": "H" + r["umaban"]}
    base.update({k: v for k, v in r.items() if k != "feed"})
    return base


def brute_force(recs):
    best = {}
    for r in recs:
        rank = (r["data_sakusei_nengappi"] or "", 1 if r["feed"] else 0, r["data_kubun"])
        if r["umaban"] not in best or rank > best[r["umaban"]][0]:
            best[r["umaban"]] = (rank, r)
    out = set()
    for _, r in best.values():
        if r["data_kubun"] != "0":
            f = _full(r)
            out.add(tuple(f.get(c) for c in RUNS_TABLE_COLUMNS))
    return out


def _frames(spark, recs):
    stored = rows(spark, "jvd_se", [_full(r) for r in recs if not r["feed"]])
    feed = rows(spark, "jvd_se_feed", [_full(r) for r in recs if r["feed"]])
    return stored, feed


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=12).map(_unambiguous))
def test_merge_matches_rule(spark, recs):
    stored, feed = _frames(spark, recs)
    got = {tuple(r) for r in merge_revisions(stored, feed).collect()}
    assert got == brute_force(recs)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=2, max_size=10).map(_unambiguous), st.randoms(use_true_random=False))
def test_batches_in_any_order_reach_the_same_table(spark, recs, rnd):
    stored, _ = _frames(spark, recs)
    feed_recs = [r for r in recs if r["feed"]]
    rnd.shuffle(feed_recs)
    path = tempfile.mkdtemp(prefix="paddock-prop-") + "/runs"
    runs_table.initialise(spark, path, stored)
    cut = rnd.randint(0, len(feed_recs))
    for part in (feed_recs[:cut], feed_recs[cut:], feed_recs[:cut]):
        runs_table.upsert(spark, path, rows(spark, "jvd_se_feed", [_full(r) for r in part]))
    got = {tuple(r) for r in runs_table.read_live(spark, path).collect()}
    assert got == brute_force(recs)
    assert len(RUN_COLUMNS) == len(RUNS_TABLE_COLUMNS)
