"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Every vector lives in the cell of its nearest centre.  Two close vectors may
live in different cells, but then the plane between the cells passes between
them, so one of the two is within half their distance of it.  Each vector
therefore also visits the cells whose dividing planes are that near, and
comparing a cell's residents with each other and with its visitors misses no
link.  Cells are compared in blocks, so no task holds a whole cell.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.components import forest
from stockwright.operators.components import connected_components

# Vectors that the centres are fitted on at most; all vectors are assigned and compared.
MAX_SAMPLE = 16_384
MAX_CELLS = 1_024
CELL_SIZE = 2_000
BLOCK_SIZE = 2_048


def unit_rows(vectors: list, width: int) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, with zeros up to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spherical_means(x: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centres of ``k`` cells at most, of length 1."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]]
    for _ in range(rounds):
        cell = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_of(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the cells that it visits."""
    near = x @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    visits = near[np.arange(len(x)), home][:, None] - near <= reach * apart[home] + 1e-9
    visits[np.arange(len(x)), home] = False
    return home, visits


def near_vectors(df: DataFrame, key: str, vector: str, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and keep one of each linked group.

    Returns the key column, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key that links reach) and ``kept``.  Vectors
    that are null, empty or zero, or hold nulls or numbers that are not finite,
    link with nothing, nor do vectors of different lengths with each other.
    Equal vectors are compared once and counted as often as they occur.  Keys
    have to be whole numbers; other columns are ignored and an empty table gives
    an empty result.
    """
    values = F.col("_vector")
    usable = (F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    rows = (df.select(F.col(key).cast("long").alias("_key"), F.col(vector).alias("_vector"))
            .withColumn("_digest", F.when(usable, F.sha2(F.array_join("_vector", ","), 256))))
    distinct = (rows.where("_digest is not null").groupBy("_digest")
                .agg(F.min("_key").alias("_id"), F.count(F.lit(1)).alias("_copies"),
                     F.first("_vector").alias("_vector")).checkpoint())
    total, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("_vector")), F.lit(0))).first()
    found = compare(distinct, total, width, threshold).checkpoint()
    links = found.groupBy("_id").agg(F.sum("_links").alias("_links"))
    groups = connected_components(found.where("_low != _id")
                                  .select(F.col("_id").alias("src"), F.col("_low").alias("dst")))
    known = (distinct.select("_digest", "_id", "_copies").join(links, "_id", "left")
             .join(groups.withColumnRenamed("node", "_id"), "_id", "left"))
    component = F.coalesce("component", "_id", "_key")
    return rows.select("_key", "_digest").join(known, "_digest", "left").select(
        F.col("_key").alias(key),
        F.coalesce(F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("_key").eqNullSafe(component).alias("kept"))


def compare(distinct: DataFrame, total: int, width: int, threshold: float) -> DataFrame:
    """For each block that a vector is compared in: its links there, and whom links reach."""
    sample = distinct.orderBy(F.xxhash64("_digest")).limit(MAX_SAMPLE).select("_vector").toArrow()
    k = max(1, min(MAX_CELLS, math.ceil(total / CELL_SIZE)))
    vectors = unit_rows(sample["_vector"].to_pylist(), width) if total else np.zeros((1, width))
    centres = spherical_means(vectors, k)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) / 2

    def assign(batches):
        for batch in batches:
            lists = batch.column(2).to_pylist()
            for at in range(0, len(lists), BLOCK_SIZE):
                part = lists[at:at + BLOCK_SIZE]
                home, visits = cells_of(unit_rows(part, width), centres, reach)
                row, cell = np.nonzero(visits)
                row = np.concatenate([np.arange(len(part)), row])
                cell = np.concatenate([home, cell])
                taken = pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(part)) for c in batch.columns),
                     pa.array([np.flatnonzero(v) for v in visits], pa.list_(pa.int32())),
                     pa.array(home, pa.int32())],
                    names=["_id", "_copies", "_vector", "_visits", "_home"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell, pa.int32())],
                                                 names=[*taken.schema.names, "_cell"])

    kind = distinct.schema["_vector"].dataType.simpleString()
    members = (distinct.select("_id", "_copies", "_vector")
               .mapInArrow(assign, f"_id long, _copies long, _vector {kind}, _visits array<int>, "
                                   "_home int, _cell int")
               .withColumn("_size", F.size("_vector")).withColumn("_resident", F.col("_home") == F.col("_cell")))
    blocks = members.groupBy("_cell", "_size").agg(
        F.ceil(F.count_if("_resident") / BLOCK_SIZE).cast("int").alias("_own"),
        F.ceil(F.count_if(~F.col("_resident")) / BLOCK_SIZE).cast("int").alias("_other"))
    # residents' blocks are numbered from 0, visitors' blocks after them
    block = F.when(F.col("_resident"), F.pmod(F.xxhash64("_id"), F.greatest("_own", F.lit(1)))).otherwise(
        F.col("_own") + F.pmod(F.xxhash64("_id"), F.greatest("_other", F.lit(1)))).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("_resident"), F.col("_own") + F.col("_other"))
                          .otherwise(F.col("_own")) - 1)
    dealt = (members.join(F.broadcast(blocks), ["_cell", "_size"]).where("_own > 0")
             .withColumn("_block", block).withColumn("_partner", F.explode(partners))
             .withColumn("_low_block", F.least("_block", "_partner"))
             .withColumn("_high_block", F.greatest("_block", "_partner"))
             .drop("_own", "_other", "_partner"))

    def linked(table: pa.Table) -> pa.Table:
        x = unit_rows(table["_vector"].to_pylist(), table["_size"][0].as_py())
        ids, copies = table["_id"].to_numpy(), table["_copies"].to_numpy()
        side, home = table["_block"].to_numpy(), table["_home"].to_numpy()
        left = np.flatnonzero(side == table["_low_block"][0].as_py())
        right = np.flatnonzero(side == table["_high_block"][0].as_py())
        a, b = np.nonzero(x[left] @ x[right].T >= threshold)
        a, b = left[a], right[b]
        if len(left) and len(right) and left[0] == right[0]:
            a, b = a[a < b], b[a < b]
        # a pair that visits each other's cells is counted in the first cell only
        visits = np.zeros((len(ids), len(centres)), bool)
        cells = table["_visits"].combine_chunks()
        visits[np.repeat(np.arange(len(ids)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = True
        cell = table["_cell"][0].as_py()
        once = (home[a] == home[b]) | ~(visits[a, home[b]] & visits[b, home[a]]) | (
            np.minimum(home[a], home[b]) == cell)
        a, b = a[once], b[once]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        order = np.argsort(ids)
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        low = ids[order][forest(len(ids), place[a], place[b])][place]
        some = links > 0
        return pa.table({"_id": ids[some], "_links": links[some].astype(np.int64), "_low": low[some]})

    return dealt.groupBy("_cell", "_size", "_low_block", "_high_block").applyInArrow(
        linked, "_id long, _links long, _low long")
