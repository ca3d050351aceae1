"""Core operators against brute-force Python on random small inputs."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kobo.operators.ranking import running_total
from kobo.operators.versions import latest_versions

_T0 = dt.datetime(2024, 1, 1)

# Versions of a few sales: small value ranges so that equal export times, equal files and
# exact copies all occur.
versions = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 3), st.sampled_from(["f1", "f2"]),
              st.integers(1, 3)),
    min_size=1, max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions)
def test_latest_version_matches_brute_force(spark, rows):
    # A (file, row) pair names one sheet row, so its value is fixed by the pair.
    data = [(tid, _T0 + dt.timedelta(hours=h), f, r, int(f[1]) * 10 + r)
            for tid, h, f, r in rows]
    df = spark.createDataFrame(data, "transaction_id string, extracted_at timestamp_ntz, "
                                     "source_file string, source_row long, amount long")
    got = {r["transaction_id"]: tuple(r) for r in latest_versions(df).collect()}
    expected = {}
    for row in data:
        key = (row[1], row[2], row[3])
        best = expected.get(row[0])
        if best is None or key > (best[1], best[2], best[3]):
            expected[row[0]] = row
    assert got == expected


amounts = st.lists(st.tuples(st.integers(1, 10_000), st.integers(0, 30)), min_size=1, max_size=40,
                   unique_by=lambda t: t[0])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=amounts)
def test_running_total_matches_sorted_cumulative_sum(spark, rows):
    df = spark.createDataFrame([(k, decimal.Decimal(v)) for k, v in rows],
                               "id long, value decimal(20,4)").repartition(3)
    out = running_total(df, [F.col("value").desc(), F.col("id").asc()], "value")
    got = {r["id"]: (r["position"], r["running_total"], r["grand_total"]) for r in out.collect()}
    ordered = sorted(rows, key=lambda t: (-t[1], t[0]))
    total, running, expected = sum(v for _, v in rows), 0, {}
    for position, (k, v) in enumerate(ordered, start=1):
        running += v
        expected[k] = (position, decimal.Decimal(running), decimal.Decimal(total))
    assert got == expected


graphs = st.lists(st.tuples(st.integers(-5, 12), st.sampled_from(["s1", "s2", "s3", "s4", "s5"])),
                  min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=graphs)
def test_components_match_graph_search(spark, pairs):
    from kobo.operators.graph import bipartite_components

    df = spark.createDataFrame(pairs, "n long, c string")
    got = {r[0]: (r[1], r[2]) for r in bipartite_components(spark, df, "n", "c").collect()}
    linked = {}
    for n, c in pairs:
        linked.setdefault(c, set()).add(n)
    neighbours = {n: set() for n, _ in pairs}
    for group in linked.values():
        for n in group:
            neighbours[n] |= group
    expected = {}
    for start in sorted(neighbours):
        if start in expected:
            continue
        seen, stack = {start}, [start]
        while stack:
            for y in neighbours[stack.pop()] - seen:
                seen.add(y)
                stack.append(y)
        for x in seen:
            expected[x] = (min(seen), len(seen))
    assert got == expected
