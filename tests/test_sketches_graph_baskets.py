"""Approximate sketches against exact counts, components against a brute-force search, and
product pairs against a brute-force self-join."""

from collections import defaultdict

import pytest

from kobo.operators.graph import bipartite_components
from kobo.plans import baskets, sketches, territories
from tests.oracle import assert_matches_sql, duckdb_rows


def _within(estimates, exact, typical=0.05, worst=0.10, share=0.95):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= worst
    assert sum(e <= typical for e in errors) >= share * len(errors)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_distinct_products_per_distributor(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in sketches.approx_distinct_products_per_distributor(spark, d).collect()}
    _, exact = duckdb_rows(d, "SELECT distributor_id, COUNT(DISTINCT product_id) FROM transactions "
                              "WHERE distributor_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1")
    _within(got, dict(exact))


def test_daily_active_distributors(spark, mid_dir):
    got = {r[0]: r[1] for r in sketches.approx_daily_active_distributors(spark, mid_dir).collect()}
    _, exact = duckdb_rows(mid_dir, "SELECT CAST(transaction_date AS DATE), COUNT(DISTINCT distributor_id) "
                                    "FROM transactions WHERE distributor_id IS NOT NULL "
                                    "AND transaction_date IS NOT NULL GROUP BY 1")
    _within(got, dict(exact))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_revenue_quantiles_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = sketches.approx_revenue_quantiles_by_region(spark, d).collect()
    _, values = duckdb_rows(d, """
        SELECT COALESCE(r.region, 'unknown'), t.revenue_ngn FROM transactions t
        LEFT JOIN (SELECT DISTINCT distributor_id, lower(trim(region)) AS region FROM distributors) r
          ON t.distributor_id = r.distributor_id
        WHERE t.revenue_ngn IS NOT NULL""")
    by_region = defaultdict(list)
    for region, v in values:
        by_region[region].append(v)
    assert {r["region"] for r in rows} == set(by_region)
    for r in rows:
        vs = by_region[r["region"]]
        assert r["n_lines"] == len(vs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            at_most = sum(x <= v for x in vs)
            assert abs(at_most - q * len(vs)) <= 0.01 * len(vs) + 1


def _brute_components(pairs):
    by_conn = defaultdict(set)
    nodes = set()
    for n, c in pairs:
        by_conn[c].add(n)
        nodes.add(n)
    neighbours = defaultdict(set)
    for group in by_conn.values():
        for n in group:
            neighbours[n] |= group
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        stack, seen = [start], {start}
        while stack:
            x = stack.pop()
            for y in neighbours[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    return comp


def test_components_on_built_graph(spark):
    # Chain 1-2-3 through connectors a, b; 4 alone; 5 and 6 share c; repeated edges and
    # NULL-free rows only.
    edges = [(3, "b"), (2, "b"), (2, "a"), (1, "a"), (1, "a"), (4, "d"), (6, "c"), (5, "c")]
    df = spark.createDataFrame(edges, "n long, c string")
    got = {r[0]: (r[1], r[2]) for r in bipartite_components(spark, df, "n", "c").collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}


def test_distributor_components_match_search(spark, small_dir):
    got = {r[0]: (r[1], r[2]) for r in territories.distributor_components(spark, small_dir).collect()}
    _, pairs = duckdb_rows(small_dir, "SELECT DISTINCT distributor_id, salesperson_id FROM transactions "
                                      "WHERE distributor_id IS NOT NULL AND salesperson_id IS NOT NULL")
    comp = _brute_components(pairs)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_frequent_pairs_match_self_join(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(baskets.frequent_product_pairs(spark, d), d,
                       baskets.FREQUENT_PRODUCT_PAIRS_SQL)


def test_count_pairs_on_built_baskets(spark):
    # Basket 1 holds products 1, 2, 3; basket 2 holds 1, 2; basket 3 holds a single product.
    rows = [(1, 1), (1, 2), (1, 3), (2, 2), (2, 1), (3, 9), (2, 2)]
    df = spark.createDataFrame(rows, "basket long, product_id long").distinct()
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in baskets.frequent_pairs(df, 1).collect()}
    assert got == {(1, 2): (2, 2 / 3, 1.0), (1, 3): (1, 1 / 3, 0.5), (2, 3): (1, 1 / 3, 0.5)}
