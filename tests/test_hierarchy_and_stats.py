"""Hierarchy with loops, exact order statistics and approximate bounds,
on small hand-made inputs."""

import math
import random

from pyspark.sql import functions as F

from ticketlake.operators import departments, hierarchy, stats


def directory(spark, pairs):
    rows = [(e, f"Name {e}", f"user{e}@example.com", "Dept", m) for e, m in pairs]
    return spark.createDataFrame(
        rows, "EMP_ID long, EMP_SORT_NAME string, EMP_EMAIL_ADR string, EMP_CLASS_7 string, EMP_MGR_ID long"
    )


# 1 is the top; 2, 3 report to 1; 4 to 2; 5 manages itself; 6 -> 7 -> 8 -> 6 is a loop
# with 9 -> 6 leading into it; 10's manager is not in the directory; 11 appears twice
# with two managers (the smaller one, 1, wins).
PAIRS = [(1, None), (2, 1), (3, 1), (4, 2), (5, 5), (6, 7), (7, 8), (8, 6), (9, 6), (10, 99), (11, 3), (11, 1)]


def test_depth_root_reports(spark):
    got = {r.EMP_ID: (r.depth, r.root_id, r.direct_reports) for r in hierarchy.depth_levels(directory(spark, PAIRS)).collect()}
    assert got[1] == (0, 1, 3)
    assert got[4] == (2, 1, 0)
    assert got[11] == (1, 1, 0)
    assert got[5] == (None, None, 1)
    assert got[9] == (None, None, 0)
    assert got[6][0] is None and got[6][2] == 2
    assert got[10] == (0, 10, 0)


def test_loops(spark):
    got = {r.EMP_ID: (r.cycle_length, r.cycle_min_id) for r in hierarchy.cycle_members(directory(spark, PAIRS)).collect()}
    assert got == {5: (1, 5), 6: (3, 6), 7: (3, 6), 8: (3, 6)}


def test_rollup(spark):
    emps = directory(spark, PAIRS)
    direct = spark.createDataFrame([(e, 1) for e in range(1, 12)], "EMP_ID long, direct_complaints long")
    got = {r.EMP_ID: (r.subtree_size, r.subtree_complaints) for r in hierarchy.chain_rollup(emps, direct).collect()}
    assert got[1] == (5, 5)  # 1, 2, 3, 4, 11
    assert got[2] == (2, 2)
    assert got[6] == (4, 4)  # the loop and 9 below it
    assert got[5] == (1, 1)
    assert got[9] == (1, 1)


def test_long_chains_and_loops(spark):
    """A chain of 21, a loop of 5 with a way of 19 into it, a loop of 2, and random reports below."""
    manager = {i: i - 1 for i in range(1, 21)} | {0: None, 100: 104} | {i: i - 1 for i in range(101, 124)} | {200: 201, 201: 200}
    rnd = random.Random(3)
    for i in range(300, 380):
        manager[i] = rnd.choice(list(manager))
    own = {i: i % 7 for i in manager if i % 3}

    def above(node):
        seen = []
        while (node := manager[node]) is not None and node not in seen:
            seen.append(node)
        return seen

    ancestors = {i: above(i) for i in manager}
    below = {i: {i} | {k for k, tops in ancestors.items() if i in tops} for i in manager}
    people = directory(spark, manager.items())
    direct = spark.createDataFrame(list(own.items()), "EMP_ID long, direct_complaints long")
    got = {tuple(r) for r in hierarchy.chain_rollup(people, direct).collect()}
    assert got == {(i, own.get(i, 0), len(x), sum(own.get(k, 0) for k in x)) for i, x in below.items()}

    rings = {i: [k for k in tops if k in below[i] and i in below[k]] for i, tops in ancestors.items() if i in tops}
    assert {tuple(r) for r in hierarchy.cycle_members(people).collect()} == {(i, len(x), min(x)) for i, x in rings.items()}
    tops = {r.EMP_ID: (r.depth, r.root_id) for r in hierarchy.depth_levels(people).collect()}
    looped = {i for i, x in ancestors.items() if rings.keys() & {i, *x}}
    assert tops == {i: (None, None) if i in looped else (len(x), [i, *x][-1]) for i, x in ancestors.items()}


def test_exact_quantiles_with_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 500)) for _ in range(3000)]
    rows += [("cold", v) for v in (5, 1, 3)] + [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r for r in stats.exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        m = len(vals)
        assert got[g].m == m
        assert got[g].p50 == vals[math.ceil(0.5 * m) - 1]
        assert got[g].p95 == vals[math.ceil(0.95 * m) - 1]
    assert got["nulls"].m == 0 and got["nulls"].p50 is None


def test_approx_reports_within_bounds(spark):
    rnd = random.Random(3)
    rows = [("D1" if i % 3 else "D2", f"c{rnd.randint(0, 4000)}", rnd.randint(-5, 400)) for i in range(20000)]
    df = spark.createDataFrame(rows, "owner_department string, customer string, days_open int")
    est = {r.owner_department: r.unique_customers_estimate for r in departments.approx_distinct_customers(df).collect()}
    exact = {r[0]: r[1] for r in df.groupBy("owner_department").agg(F.count_distinct("customer")).collect()}
    for d in exact:
        assert abs(est[d] - exact[d]) <= 0.05 * exact[d]
    q = {r.owner_department: r for r in departments.approx_age_quantiles(df).collect()}
    for d in exact:
        vals = sorted(v for k, _, v in rows if k == d)
        n = len(vals)
        for name, p in (("p50_days", 0.5), ("p90_days", 0.9), ("p99_days", 0.99)):
            v = getattr(q[d], name)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in positions) <= 0.01 * n
