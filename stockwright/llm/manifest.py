"""Merkle manifest of a dataset: one digest for all its records, and a proof for each.

Records are the leaves of one tree for each group, in the order of their keys;
every run of eight neighbours has one digest above it, up to the group's root,
and the roots of all groups lead to the dataset's root in the same way.  Trees are worked
on in blocks of four levels: the tops of all blocks are the leaves of a smaller
tree, which is solved first; then each block meets the way from its top to the
root, and completes its own levels, the proofs and their check in one go.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.numbering import number_rows

FAN = 8
LEVELS = 4  # of a block

# What to put before and after a digest to get the one above it, from the leaf up.
PROOF = "array<struct<before:string,after:string>>"
Steps = list[tuple[str, str]]


def record_digest(*columns: str) -> Column:
    """SHA-256 of a record, in hexadecimal, whose fields cannot run into each other.

    A field is its length in bytes, a colon and its value as text; a null is a dash.
    """
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(*digests: str) -> str:
    """The digest above a run of digests."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(digest: str, steps: Steps) -> str:
    """The root that a leaf leads to by its proof."""
    for before, after in steps:
        digest = joined(before, digest, after)
    return digest


def levels_above(digests: list[str], whole: bool, height: int) -> list[list[str]]:
    """A block's digests level by level, up to its height, or to the root if it is a whole tree."""
    levels = [digests]
    while len(levels) <= height and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([joined(*below[i:i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def steps_below(levels: list[list[str]], outer: Steps) -> list[Steps]:
    """The way to the root from each of a block's leaves, given that from its top."""
    ways = [outer]
    for level in reversed(levels[:-1]):
        above, ways = ways, []
        for i in range(len(level)):
            first = i - i % FAN
            ways.append([("".join(level[first:i]), "".join(level[i + 1:first + FAN])), *above[i // FAN]])
    return ways


def _levels(block: pd.DataFrame, height: int) -> list[list[str]]:
    return levels_above(block["digest"].tolist(), block["size"].iloc[0] <= FAN ** height, height)


def _as_structs(ways: list[Steps]) -> list[list[dict]]:
    return [[{"before": b, "after": a} for b, a in way] for way in ways]


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** height))


def block_tops(nodes: DataFrame, height: int) -> DataFrame:
    """The digest over each block of nodes (tree, place, size, digest), as nodes of a smaller tree."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        levels = _levels(block.sort_values("place"), height)
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1],
                             "size": -(-block["size"].iloc[:1] // FAN ** height), "digest": levels[-1]})

    return (_blocks(nodes, height).select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
            .applyInPandas(reduce, "tree long, place long, size long, digest string").checkpoint())


def finish_blocks(nodes: DataFrame, outer: DataFrame, height: int, carry: str = "", kinds: str = "") -> DataFrame:
    """Lead each node to the root, given the way from its block's top.

    ``outer`` has tree, block, the roots to name and ``proof``.  With ``carry``,
    a column of digests to be folded, also where each of them leads.
    """
    roots = [c for c in outer.columns if c.endswith("root")]

    def finish(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        ways = steps_below(_levels(block, height), [(s["before"], s["after"]) for s in top["proof"].iloc[0]])
        found = block.drop(columns=["block", "size"]).assign(**{c: top[c].iloc[0] for c in roots},
                                                             proof=_as_structs(ways))
        return found.assign(folded_root=list(map(fold, block[carry], ways))) if carry else found

    schema = ", ".join(["tree long, place long, digest string", *([kinds] if kinds else []),
                        *(f"{c} string" for c in roots), f"proof {PROOF}", *(["folded_root string"] if carry else [])])
    return (_blocks(nodes, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(finish, schema))


def ways_to_root(nodes: DataFrame, height: int) -> DataFrame:
    """For nodes (tree, place, size, digest): tree, place, the tree's root and the proof that leads there."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    outer = ways_to_root(block_tops(nodes, height), height).withColumnRenamed("place", "block")
    return finish_blocks(nodes, outer, height).drop("digest").checkpoint()


def prove_records(df: DataFrame, key: str, group: str, digest: str, received: str,
                  height: int = LEVELS) -> DataFrame:
    """Prove each record's place in the dataset, and check the record that was received against it.

    ``digest`` and ``received`` are columns with digests of the record as it was
    and as it is now.  Returns the key column, ``leaf`` (the first of them),
    ``subroot`` (the group's root), ``root`` (the dataset's), ``proof`` (what
    stands before and after the digest on each level), ``folded_root`` (where the
    proof leads from the received digest) and ``verified``: whether that is the
    root.  Keys ascend, null first; rows with one key go by their digests.
    Null is a group of its own and comes first.  Digests must not be null.  Other
    columns are ignored and an empty table gives an empty result.  A task holds
    the digests of one block at a time, which has ``height`` levels and so up to
    8 ** height records.
    """
    leaves = number_rows(df.select(F.col(group).alias("_group"), F.col(key).alias("_key"),
                                   F.col(digest).alias("digest"), F.col(received).alias("received")),
                         ["_group", "_key", "digest", "received"], "_rank")
    groups = number_rows(leaves.groupBy("_group").agg(F.min("_rank").alias("_first"), F.count("*").alias("size")),
                         ["_group"], "tree", 0).checkpoint()
    nodes = (leaves.join(groups.withColumnRenamed("_group", "_of"), F.col("_group").eqNullSafe(F.col("_of")))
             .select("tree", (F.col("_rank") - F.col("_first")).alias("place"), "size", "digest", "received", "_key"))

    in_group = ways_to_root(block_tops(nodes, height), height).withColumnRenamed("root", "subroot")
    roots = (in_group.where("place = 0")
             .select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                     F.lit(groups.count()).cast("long").alias("size"), F.col("subroot").alias("digest")))
    over = ways_to_root(roots, height).select(F.col("place").alias("tree"), "root", F.col("proof").alias("_over"))
    outer = in_group.join(over, "tree").select("tree", F.col("place").alias("block"), "subroot", "root",
                                               F.concat("proof", "_over").alias("proof"))

    kind = df.schema[key].dataType.simpleString()
    return (finish_blocks(nodes, outer, height, "received", f"received string, _key {kind}")
            .select(F.col("_key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
