"""Merkle manifests compared with trees built in memory, on rows made up for these tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import manifest
from ledgerloom.session import new_folder


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 4095, 4096])
def test_positions_find_every_level(leaves):
    for height in {manifest.levels_above(leaves), manifest.RUN_LEVELS}:
        nodes = [str(i) for i in range(leaves)]
        log = manifest.completion_order(nodes, height)
        for level in range(height + 1):
            assert [log[i] for i in manifest.positions(level, leaves, height)] == nodes
            nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]


def test_proofs_lead_to_the_root(spark):
    """A group over several runs, a lone row, a NULL group, an empty name, NULL and repeated keys, clashing columns."""
    rows = [(i, "big", 1) for i in range(4500)] + [(7, "one", 1), (1, None, 1), (2, None, 1), (3, "", 1)] + [(None, "odd", 1), (5, "odd", 1)] + [(5, "odd", 1)] * 20
    table = spark.createDataFrame(rows, "k long, g string, total int").withColumn("leaf", manifest.record_digest(F.col("k"), F.col("g")))
    built = manifest.build_manifest(table, "g", ["k"], new_folder(spark, "manifest-test"))

    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for k, g, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(g, []).append(digest(field(k), field(g)))
    subroots = [levels(leaves)[-1][0] for leaves in groups.values()]
    assert built.root == levels(subroots)[-1][0]

    proved = manifest.proofs(built, built.leaves).select("g", "leaf", "subroot", manifest.folded("leaf").alias("root"),
                                                         manifest.folded(F.sha2("leaf", 256)).alias("forged"), F.size("path").alias("steps"))
    got = proved.collect()
    assert sorted(r.leaf for r in got) == sorted(leaf for leaves in groups.values() for leaf in leaves)
    assert {r.root for r in got} == {built.root} and built.root not in {r.forged for r in got}
    assert {(r.g, r.subroot) for r in got} == set(zip(groups, subroots))
    assert {r.g: r.steps for r in got} == {"big": 5, "one": 1, None: 2, "": 1, "odd": 3}
    some = manifest.proofs(built, built.leaves.filter("k = 4400"))
    assert [r.root for r in some.select(manifest.folded("leaf").alias("root")).collect()] == [built.root]


def test_empty_table_has_no_root(spark):
    built = manifest.build_manifest(spark.createDataFrame([], "g string, k long, leaf string"), "g", ["k"], new_folder(spark, "manifest-test"))
    assert built.root is None and manifest.proofs(built, built.leaves).count() == 0
