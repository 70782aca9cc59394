"""Surrogate keys, graph walks and pair finding against brute-force answers."""

from __future__ import annotations

import itertools
import re
from collections import deque

from pyspark.sql import functions as F

from peoplelake.operators.graph import descendants, levels_to_top
from peoplelake.operators.keys import consecutive_ids, distinct_ids


def test_consecutive_ids_cover_one_to_n_whatever_the_partitioning(spark):
    df = spark.createDataFrame([(i % 7, f"v{i % 5}") for i in range(500)], "a int, b string")
    for parts in (1, 3, 17):
        numbered = consecutive_ids(df.repartition(parts), "sk")
        assert sorted(r["sk"] for r in numbered.collect()) == list(range(1, 501))


def test_ordered_ids_follow_the_order_and_keep_copies_together(spark):
    data = [(None, "x"), ("b", None), ("a", "y"), ("a", "y"), ("a", None), ("B", "z")] * 3
    df = spark.createDataFrame(data, "a string, b string").repartition(4)
    numbered = consecutive_ids(df, "sk", order_by=[F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()])
    got = [(r["a"], r["b"]) for r in numbered.orderBy("sk").collect()]
    def nulls_first(t):
        return tuple((v is not None, v or "") for v in t)

    assert got == sorted(data, key=nulls_first)


def test_distinct_ids_are_a_function_of_the_rows(spark):
    df = spark.createDataFrame([(i % 40, i % 3) for i in range(300)], "a int, b int")
    first = {(r["a"], r["b"]): r["sk"] for r in distinct_ids(df, "sk").collect()}
    again = {(r["a"], r["b"]): r["sk"] for r in distinct_ids(df.repartition(7).orderBy("b"), "sk").collect()}
    assert first == again
    assert sorted(first.values()) == list(range(1, len(first) + 1))


def test_distinct_ids_shuffle_rows_once(spark):
    rows = [(k % 40 or None, "x" * (k % 3) or None) for k in range(300)] + [(None, None)] * 50
    numbered = distinct_ids(spark.createDataFrame(rows, "a int, b string"), "sk")
    got = [tuple(r) for r in numbered.collect()]
    assert sorted(r[0] for r in got) == list(range(1, len(set(rows)) + 1))
    assert {r[1:] for r in got} == set(rows)
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"^\W*Exchange hashpartitioning", plan, re.MULTILINE)) == 1
    assert distinct_ids(spark.createDataFrame([], "a int, b string"), "sk").isEmpty()


# A reporting graph with two trees, a shared employee (two managers), a cycle and a self-edge.
EDGES = [(2, 1), (3, 1), (4, 2), (5, 4), (6, 5), (7, 3), (4, 3), (11, 10), (12, 11), (20, 21), (21, 22),
         (22, 20), (23, 22), (30, 30)]


def _edges(spark):
    return spark.createDataFrame([e for e in EDGES if e[0] != e[1]], "emp_id int, manager_id int")


def _brute_levels():
    parents, nodes = {}, set()
    for c, p in EDGES:
        if c != p:
            parents.setdefault(c, set()).add(p)
            nodes |= {c, p}
    tops = {n for n in nodes if n not in parents}
    out = {}
    for c in parents:
        seen, queue, found = {c}, deque([(c, 0)]), []
        while queue:
            n, d = queue.popleft()
            if n in tops:
                found.append((d, n))
                continue
            for p in parents.get(n, ()):
                if p not in seen:
                    seen.add(p)
                    queue.append((p, d + 1))
        out[c] = (min(found)[0], min(t for d, t in found if d == min(found)[0])) if found else (None, None)
    return out


def _brute_subtrees():
    children = {}
    for c, p in EDGES:
        if c != p:
            children.setdefault(p, set()).add(c)
    out = {}
    for m in children:
        dist, queue = {}, deque([(m, 0)])
        while queue:
            n, d = queue.popleft()
            for c in children.get(n, ()):
                if c != m and c not in dist:
                    dist[c] = d + 1
                    queue.append((c, d + 1))
        out[m] = (len(dist), max(dist.values()))
    return out


def test_levels_to_top_match_brute_force(spark):
    got = {r["emp_id"]: (r["levels"], r["top_id"]) for r in levels_to_top(_edges(spark)).collect()}
    assert got == _brute_levels()


def test_descendants_match_brute_force(spark):
    pairs = descendants(_edges(spark))
    got = {r["anc"]: (r["n"], r["d"]) for r in
           pairs.groupBy("anc").agg(F.count(F.lit(1)).alias("n"), F.max("dist").alias("d")).collect()}
    assert got == _brute_subtrees()


def test_ids_with_one_parent_are_not_compared_with_pairs_found_before(spark, monkeypatch):
    tree = spark.createDataFrame([(k, k // 2) for k in range(2, 40)], "emp_id int, manager_id int")
    join, compared = type(tree).join, []

    def counting_join(left, right, on=None, how=None):
        if how == "left_anti":
            compared.append(right.count())
        return join(left, right, on, how)

    monkeypatch.setattr(type(tree), "join", counting_join)
    pairs = descendants(tree).collect()
    assert len(pairs) == sum(k.bit_length() - 1 for k in range(2, 40))
    assert compared and not any(compared)
