"""Dataset proofs against trees built in memory."""
import hashlib

import pytest
from pyspark.sql import functions as F

from stockwright.llm import manifest


def above(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf what stands before and after it on each level."""
    ways, own = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(own):
            first = at // 8 * 8
            ways[i].append(("".join(leaves[first:at]), "".join(leaves[at + 1:first + 8])))
            own[i] = at // 8
        leaves = [above(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], ways


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_match_a_plain_tree(spark, height):
    sizes = {None: 1, "": 9, "a": 70, "b": 8, "é": 2, "z": 513, **{f"g{i:02}": 1 for i in range(8)}}
    rows = [(g, k, above(f"{g}{k}"), "x", 1) for g, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "group string, id int, digest string, root string, size int").repartition(4)
    changed = F.when(F.col("id") == 7, F.sha2("digest", 256)).otherwise(F.col("digest"))
    got = {(r.group, r.id): r for r in manifest.prove_records(
        df.withColumn("received", changed).withColumn("both", F.struct("group", "id")), "both", "group", "digest",
        "received", height).select("both.*", "*").collect()}
    assert len(got) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([above(f"{g}{k}") for k in range(sizes[g])]) for g in groups}
    root, tops = plain_tree([trees[g][0] for g in groups])
    for group, top in zip(groups, tops):
        for k, way in enumerate(trees[group][1]):
            row = got[group, k]
            assert [tuple(s) for s in row.proof] == way + top
            assert (row.leaf, row.subroot, row.root) == (above(f"{group}{k}"), trees[group][0], root)
            assert row.verified == (k != 7) == (row.folded_root == root)


def test_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, "c")], "id int, digest string")
    got = manifest.prove_records(df.withColumn("g", F.lit("g")), "id", "g", "digest", "digest").collect()
    assert len(got) == 4 and all(r.verified and r.root == above("a", "b", "b", "c") for r in got)
    assert manifest.prove_records(df.limit(0).withColumn("g", F.lit("g")), "id", "g", "digest", "digest").count() == 0


def test_fields_do_not_run_into_each_other(spark):
    df = spark.createDataFrame([("a", "1:b"), ("a1:", "b"), (None, "-"), ("-", None), ("", "é")], "a string, b string")
    got = [r[0] for r in df.select(manifest.record_digest("a", "b")).collect()]
    assert got == [above(t) for t in ("1:a3:1:b", "3:a1:1:b", "-1:-", "1:--", "0:2:é")]
