"""Property tests: change application against a brute force, rule counting invariants
and positions, over random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakehold.operators.keyed import dense_positions
from lakehold.operators.quality import Rule, RuleCheck
from lakehold.plans.changes import CHANGE_LANDING_SCHEMA, apply_scd1

BASE = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

change = st.tuples(
    st.sampled_from(["a", "b", "c"]),                                   # key
    st.sampled_from(["APPEND", "UPDATE", "DELETE"]),                    # operation
    st.integers(0, 3),                                                  # change time (hours)
    st.integers(0, 2),                                                  # landing time (days)
    st.one_of(st.none(), st.sampled_from(["x", "y"])),                  # lastname
    st.one_of(st.none(), st.sampled_from(["1 Road", "2 Road"])),        # address
)


def brute_force(rows):
    """Latest change per key by (time, landing, DELETE, lastname, firstname, email, address, rescued)."""
    def key(r):
        _, op, t, a, last, addr = r
        def nl(v):
            return (v is not None, v or "")
        return (t, a, op == "DELETE", nl(last), nl("F"), nl("e"), nl(addr), nl(None))
    out = {}
    for k in {r[0] for r in rows}:
        best = max((r for r in rows if r[0] == k), key=key)
        if best[1] != "DELETE":
            out[k] = (best[4], best[5])
    return out


@SETTINGS
@given(st.lists(change, min_size=1, max_size=25))
def test_type1_application_matches_brute_force(spark, rows):
    feed = [(k, "F", last, "e", addr, op, (BASE + dt.timedelta(hours=t)).strftime("%m-%d-%Y %H:%M:%S"),
             None, "f", BASE + dt.timedelta(days=a)) for k, op, t, a, last, addr in rows]
    df = spark.createDataFrame(feed, CHANGE_LANDING_SCHEMA)
    got = {r.id: (r.lastname, r.address) for r in apply_scd1(df).collect()}
    assert got == brute_force(rows)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.booleans())),
                min_size=1, max_size=30))
def test_rule_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "a int, b boolean")
    rc = RuleCheck("d", [Rule("pos", "a > 0", drop=True), Rule("flag", "b"), Rule("both", "a > 0 AND b", drop=True)])
    kept = rc.apply(df).count()
    res = rc.results()
    assert res["input_records"] == len(rows) and res["output_records"] == kept
    assert all(e["passed_records"] + e["failed_records"] == len(rows) for e in res["expectations"])
    assert kept == sum(1 for a, b in rows if a is not None and a > 0 and b is True)


@SETTINGS
@given(st.sets(st.text(alphabet="abcxyz", min_size=1, max_size=4), min_size=1, max_size=40),
       st.integers(1, 6))
def test_dense_positions_number_sorted_keys(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r.pos, r.k) for r in dense_positions(df, "k", partitions=parts).collect())
    assert got == list(enumerate(sorted(keys), start=1))
