"""Entity resolution against a brute-force union-find, and the models
against held-out data and nearest-centre checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import entities
from ledgerline.plans.lines import enriched_lines_at
from ledgerline.sources.tables import read_table


def union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, email, phone in rows:
        find(cid)
        keys = []
        if email is not None and email.strip(" \t\n\r\f\v") != "":
            keys.append("e:" + email.strip(" \t\n\r\f\v").lower())
        digits = "".join(ch for ch in (phone or "") if "0" <= ch <= "9")
        if len(digits) >= 7:
            keys.append("p:" + digits)
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_entity_resolution_equals_union_find(spark, sf_mid):
    raw = read_table(spark, sf_mid, "customer_rows")
    want = union_find_groups([(r.customer_id, r.email, r.phone) for r in raw.collect()])
    got = {r.customer_id: (r.entity_id, r.group_size) for r in entities.resolve_customers(raw).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


@pytest.mark.parametrize("few_links", [0, 200_000])
def test_components_settle_on_a_long_chain(spark, monkeypatch, few_links):
    from ledgerline.operators import components
    from ledgerline.operators.components import connected_components

    monkeypatch.setattr(components, "FEW_LINKS", few_links)
    # A chain n0 - k0 - n1 - k1 - ... made up for the test, with a second component.
    edges = [(f"n{i:03d}", f"k{i}") for i in range(60)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(60)]
    edges += [("z1", "solo"), ("z2", "solo")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {"n000", "z1"}
    assert sum(1 for v in got.values() if v == "n000") == 61


@pytest.mark.parametrize("few_links", [0, 200_000])
def test_components_of_nodes_and_keys_that_are_null(spark, monkeypatch, few_links):
    from ledgerline.operators import components

    monkeypatch.setattr(components, "FEW_LINKS", few_links)
    edges = [(3, 1), (2, 1), (2, 7), (5, 7), (9, None), (8, None), (None, 1), (3, 1)]
    got = components.connected_components(spark.createDataFrame(edges, "node long, key long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2, 2), (3, 2), (5, 2), (8, 8), (9, 9), (None, None)], key=str)


def test_few_links_are_joined_without_a_shuffle_for_every_round(spark):
    from ledgerline.operators.components import connected_components

    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    edges = spark.createDataFrame([(i + j, i) for i in range(30) for j in (0, 1)], "node long, key long")
    context = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("few-links", "components of few links")
        assert {r.component for r in connected_components(edges).collect()} == {0}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    jobs = map(context.statusTracker().getJobInfo, context.statusTracker().getJobIdsForGroup("few-links"))
    stages = {stage for job in jobs for stage in job.stageIds}
    tasks = [info.numTasks for info in map(context.statusTracker().getStageInfo, stages) if info]
    assert 0 < sum(tasks) <= 5 * 40
