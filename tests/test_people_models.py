"""Identity linking, sampling and learned jobs, checked against brute force and laws."""

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rollbook.operators.linking import connected_components
from rollbook.operators.sampling import stratified_sample
from rollbook.plans import people
from tests.support import data_dir


def _union_find_partition(identities):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for i, ident in enumerate(identities):
        parent[i] = i
        last, first, cert, codist = ident
        if cert:
            by_key.setdefault(("cert", cert), []).append(i)
        if last and first and codist:
            by_key.setdefault(("name", last, first, codist), []).append(i)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for i, ident in enumerate(identities):
        groups.setdefault(find(i), set()).add(ident)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_resolution_matches_union_find(spark, scale):
    src = data_dir(scale)
    identities = [tuple(r) for r in duckdb.sql(
        f"SELECT DISTINCT upper(rtrim(LastName)), upper(rtrim(FirstName)), trim(cert), "
        f"trim(codist) FROM '{src}/personnel.parquet'").fetchall()]
    expected = _union_find_partition(identities)
    got = {}
    for r in people.teacher_identity_resolution(spark, src).collect():
        got.setdefault(r["person_id"], set()).add(
            (r["last_name"], r["first_name"], r["cert"], r["codist"]))
    assert {frozenset(g) for g in got.values()} == expected


def test_connected_components_chain_and_hot_key(spark):
    # A chain a-b-c-d through alternating keys, a hot key shared by many nodes,
    # and a node with no key at all.
    rows = [(1, "k1"), (2, "k1"), (2, "k2"), (3, "k2"), (3, "k3"), (4, "k3"), (9, None)]
    rows += [(100 + i, "hot") for i in range(200)]
    comp = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(rows, "node long, key string")).collect()}
    assert {comp[n] for n in (1, 2, 3, 4)} == {1}
    assert {comp[100 + i] for i in range(200)} == {100}
    assert comp[9] == 9


def test_stratified_sample_laws(spark):
    # Made-up rows: a hot stratum, small strata and exact repeats.
    rows = [("hot", i % 50) for i in range(5000)] + [("small", 1), ("small", 1), ("tiny", 7)]
    rows += [(f"s{j}", i) for j in range(10) for i in range(30)]
    df = spark.createDataFrame(rows, "stratum string, v int")
    sample = stratified_sample(df, ["stratum"], k=20, seed=3)
    got = sample.collect()
    counts = {}
    for r in got:
        counts[r["stratum"]] = counts.get(r["stratum"], 0) + 1
    assert counts["hot"] == 20 and counts["small"] == 2 and counts["tiny"] == 1
    assert all(counts[f"s{j}"] == 20 for j in range(10))
    source = {}
    for r in rows:
        source[r] = source.get(r, 0) + 1
    picked = {}
    for r in got:
        picked[tuple(r)] = picked.get(tuple(r), 0) + 1
    assert all(picked[r] <= source[r] for r in picked)
    again = stratified_sample(df, ["stratum"], k=20, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_stratified_sample_ranks_few_rows(spark):
    df = spark.range(20_000).selectExpr("id % 3 AS stratum", "id % 7000 AS v")
    sample = stratified_sample(df, ["stratum"], k=20, seed=3)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    # All rows move once, to number repeats; then each task passes on its smallest ones.
    assert plan.count("Exchange hashpartitioning") == 2 and "WindowGroupLimit" in plan
    name = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "5")
    try:
        in_parts = stratified_sample(df, ["stratum"], k=20, seed=3).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(in_parts) == sorted(sample.collect())
    assert len(in_parts) == 60


def test_staff_audit_sample_on_table(spark, odd):
    raw = spark.read.parquet(f"{odd}/personnel.parquet")
    sizes = {(r[0], r[1]): r[2] for r in raw.groupBy(F.trim("SchoolYear"), "codist").count()
             .collect()}
    got = people.staff_audit_sample(spark, odd, k=20, seed=1)
    per = {(r[0], r[1]): r[2] for r in got.groupBy(F.trim("SchoolYear"), "codist").count()
           .collect()}
    assert per == {k: min(20, n) for k, n in sizes.items()}
    assert got.columns == raw.columns


def test_exit_risk_beats_chance_on_held_out_year(spark, sf001):
    scored = people.teacher_exit_risk(spark, sf001)
    holdout = scored.filter(F.col("split") == "holdout")
    assert holdout.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="exit_risk", labelCol="exited").evaluate(
        holdout)
    assert auc > 0.55, auc
    assert scored.filter((F.col("exit_risk") < 0) | (F.col("exit_risk") > 1)).count() == 0
