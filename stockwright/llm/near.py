"""Near-duplicate texts: chosen-path search for candidates, then an exact comparison.

A text is the set of its runs of five words, and 64 minwise hashes stand for
the set.  Independent trees search for similar sets: a node sends each text on
by the value of a hash that the node chooses, and a third of all nodes by a
second one as well, so two texts that are three quarters alike share one path on
average, however deep a tree goes.  A node with few texts is compared
exhaustively; a larger one compares some of them with all others and branches
again, until what is left has been linked.  Texts that look half alike in any
node form candidate groups, and within these all links are settled on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm import arrow_text
from stockwright.llm.arrow_text import mix
from stockwright.llm.components import forest
from stockwright.operators.components import connected_components

SHINGLE = 5
HASHES = 64
TREES = 16
# Nodes up to this size are compared exhaustively.
SMALL_NODE = 4096
# Sets with a similarity of 0.75 agree in fewer than half of 64 hashes once in 100,000 times.
LIKELY = HASHES // 2
# Texts of a larger node that are compared with all others before it branches.
PIVOTS = 16
# Shingles of a candidate group that one task compares; larger groups are compared in blocks.
TASK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block, as fingerprints, with the texts' places."""
    data = arrow_text.lower(data)
    start, end, owner = arrow_text.words(data, bounds)
    word = arrow_text.prints(arrow_text.prefix_sums(data), start, end)
    n = len(word)
    total = word.copy()
    complete = np.ones(n, bool)
    for step in range(1, SHINGLE):
        total = mix(total)
        complete[max(n - step, 0):] = False
        same = owner[step:] == owner[:-step] if step < n else np.zeros(0, bool)
        complete[:len(same)] &= same
        total[:len(same)] += np.where(same, word[step:], np.uint64(0))
    first = np.ones(n, bool)
    first[1:] = owner[1:] != owner[:-1]
    # a text of fewer words than a shingle is one shingle
    keep = complete | first & (np.bincount(owner, minlength=1)[owner] < SHINGLE if n else first)
    owner, total = owner[keep], mix(total[keep])
    some = arrow_text.first_of_each(owner, total)
    return owner[some], total[some]


def sketch(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts that have shingles, their minwise hashes and a digest of each set."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
    hashes = np.zeros((len(starts), HASHES), np.uint32)
    digests = np.zeros((len(starts), 2), np.uint64)
    if len(starts):
        for i in range(HASHES):
            hashes[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _TERMS[i], starts) >> np.uint64(32)
        digests[:, 0] = np.add.reduceat(values, starts)
        digests[:, 1] = np.add.reduceat(mix(values ^ _TERMS[0]), starts)
    return owner[starts], hashes, digests


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in arrow_text.blocks(batch, 1):
            owner, values = shingles(data, bounds)
            some, hashes, digests = sketch(owner, values)
            place = np.full(rows.num_rows, -1)
            place[some] = np.arange(len(some))
            at = pa.array(place, mask=place < 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.bincount(owner, minlength=rows.num_rows)),
                 arrow_text.binary_rows(digests).take(at), arrow_text.binary_rows(hashes).take(at)],
                names=["_key", "n_shingles", "_digest", "_hashes"])


def children(node: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes below, by one or two hashes that each row's node chooses, and their rows."""
    rows = np.arange(len(node))
    first = node % np.uint64(HASHES)
    more = rows[(node >> np.uint64(8)) % np.uint64(3) == 0]
    second = (first + np.uint64(1) + (node >> np.uint64(16)) % np.uint64(HASHES - 1))[more] % np.uint64(HASHES)
    rows, chosen = np.append(rows, more), np.append(first, second)
    value = hashes[rows, chosen.astype(np.int64)].astype(np.uint64)
    return mix(node[rows] ^ mix(value + (chosen + np.uint64(1) << np.uint64(32)))), rows


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send rows (_id, _hashes) into all trees, and those with a node and a group on from there."""
    for batch in batches:
        hashes = arrow_text.matrix(batch.column(1), np.uint32, HASHES)
        if batch.num_columns == 4:
            below, rows = children(batch.column(2).to_numpy().view(np.uint64), hashes)
            groups = batch.column(3).take(pa.array(rows))
        else:
            tops = np.repeat(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(hashes))
            below, rows = children(tops, np.tile(hashes, (TREES, 1)))
            rows %= max(len(hashes), 1)
            groups = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(below.view(np.int64)), groups],
                                         names=["_id", "_node", "_group"])


def _compare_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all rows of each node; rows arrive sorted by node."""
    for table in arrow_text.whole_groups(batches, "_node"):
        node, ids = table["_node"].to_numpy(), table["_id"].to_numpy()
        hashes = arrow_text.matrix(table["_hashes"], np.uint32, HASHES)
        left, right = [], []
        a = np.arange(len(node) - 1)
        for step in range(1, SMALL_NODE):
            a = a[:np.searchsorted(a, len(node) - step)]
            a = a[node[a] == node[a + step]]
            if not len(a):
                break
            for part in np.array_split(a, len(a) // 50_000 + 1):
                alike = (hashes[part] == hashes[part + step]).sum(1) >= LIKELY
                left.append(part[alike])
                right.append(part[alike] + step)
        if left:
            low = forest(len(ids), np.concatenate(left), np.concatenate(right))
            some = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[low[some]])],
                                             names=["src", "dst"])


def _compare_with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each part of a node with its pivots, which come first in the part.

    A row without a group joins that of the first pivot that it resembles.
    """
    for table in arrow_text.whole_groups(batches, "_task"):
        batch = table.combine_chunks().to_batches()[0]
        task = batch.column(0).to_numpy()
        hashes = arrow_text.matrix(batch.column(3), np.uint32, HASHES)
        pivot = batch.column(5).to_numpy(zero_copy_only=False)
        ids = batch.column(2).to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
        for first, last in zip(cuts, cuts[1:]):
            middle = first + int(pivot[first:last].sum())
            if middle == last:
                continue
            order = np.argsort(ids[first:middle]) + first
            alike = np.stack([(hashes[middle:last] == hashes[p]).sum(1) >= LIKELY for p in order], 1)
            alike &= ids[middle:last, None] != ids[order]
            rows = batch.slice(middle, last - middle)
            group = pa.array(ids[order][alike.argmax(1)], mask=~alike.any(1))
            near = arrow_text.lists([ids[order][a] for a in alike], pa.int64())
            done = pa.array(np.isin(ids[middle:last], ids[order]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(2), rows.column(3), rows.column(1), pc.coalesce(rows.column(4), group), near, done],
                names=["_id", "_hashes", "_node", "_group", "_near", "_done"])


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all likely near-duplicates among sets (_id, _hashes).

    Rows of a large node that resemble one pivot are connected, so a node whose rows all
    belong to one group needs no more search.  Pivots are drawn from the rows
    outside the node's main group, and leave it once they have met all others.
    """
    links, frontier = [], sets.mapInArrow(_branch, "_id long, _node long, _group long")
    while True:
        draw = F.xxhash64("_node", "_id")
        grouped = (F.count("_group") == F.count("*")) & (F.min("_group") == F.max("_group"))
        nodes = (frontier.groupBy("_node")
                 .agg(F.count("*").alias("_n"), F.min_by("_group", draw).alias("_main"),
                      F.coalesce(grouped, F.lit(False)).alias("_settled"))
                 .where("_n > 1 and not _settled").drop("_settled").checkpoint())
        rows = frontier.join(nodes, "_node").join(sets, "_id").checkpoint()
        links.append(rows.where(F.col("_n") <= SMALL_NODE).select("_node", "_id", "_hashes")
                     .repartition("_node").sortWithinPartitions("_node", "_id")
                     .mapInArrow(_compare_small, "src long, dst long"))
        large = rows.where(F.col("_n") > SMALL_NODE).withColumn("_parts", F.ceil(F.col("_n") / SMALL_NODE))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, links).distinct()
        columns = ["_node", "_id", "_hashes", "_group"]
        pivots = (large.where("_group is null or _main is null or _group != _main")
                  .groupBy("_node", F.pmod(draw, F.lit(PIVOTS)).alias("_slot"))
                  .agg(F.min_by(F.struct("_id", "_hashes", "_group", "_parts"), draw).alias("_pivot"))
                  .select("_node", "_pivot.*").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
        members = large.withColumn("_part", F.pmod(F.xxhash64("_id"), "_parts"))
        task = F.xxhash64("_node", F.col("_part").cast("long")).alias("_task")
        compared = (members.select(task, *columns, F.lit(False).alias("_first"))
                    .unionByName(pivots.select(task, *columns, F.lit(True).alias("_first")))
                    .repartition("_task").sortWithinPartitions("_task", F.desc("_first"))
                    .mapInArrow(_compare_with_pivots, "_id long, _hashes binary, _node long, _group long, "
                                                      "_near array<long>, _done boolean").checkpoint())
        links.append(compared.select(F.col("_id").alias("src"), F.explode("_near").alias("dst")))
        frontier = (compared.where("not _done").select("_id", "_hashes", "_node", "_group")
                    .mapInArrow(_branch, "_id long, _node long, _group long"))


def exact_links(owner: np.ndarray, values: np.ndarray, n: int, percent: int) -> np.ndarray:
    """The smallest text that links reach from each of ``n``, by full comparison of their sets.

    A text that has been reached needs no further comparison with those reached before.
    """
    label = np.arange(n)
    sizes = np.bincount(owner, minlength=n)
    ids = np.unique(values, return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(ids.max(initial=0) + 1, bool)
    waiting = np.ones(n, bool)
    rest_owner, rest_ids = owner, ids
    for first in range(n):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue:
            text = queue.pop()
            own = ids[starts[text]:starts[text] + sizes[text]]
            marked[own] = True
            shared = np.bincount(rest_owner[marked[rest_ids]], minlength=n)
            marked[own] = False
            near = waiting & (100 * shared >= percent * (sizes + sizes[text] - shared)) & (shared > 0)
            found = np.flatnonzero(near)
            label[found] = first
            waiting[found] = False
            queue += found.tolist()
            if 2 * sizes[waiting].sum() < len(rest_ids):
                left = waiting[rest_owner]
                rest_owner, rest_ids = rest_owner[left], rest_ids[left]
    return label


def near_duplicates(df: DataFrame, key: str, text: str, percent: int = 75) -> DataFrame:
    """Link texts that share ``percent`` of their shingles and keep one of each linked group.

    Returns the key column, ``n_shingles`` (distinct ones), ``component_id``
    (the smallest key that links reach) and ``kept``.  Words are separated by
    white space of ASCII, and A-Z counts as a-z.  A text of one to four words is
    one shingle; a null text, or one without words, has none and links with
    nothing.  Texts with equal sets are compared once.  Keys have to be whole
    numbers, unique where texts differ; other columns are ignored and an empty
    table gives an empty result.
    """
    source = df.select(F.col(key).cast("long").alias("_key"), F.col(text).cast("string").alias("_text"))
    rows = source.mapInArrow(_sets, "_key long, n_shingles long, _digest binary, _hashes binary").checkpoint()
    sets = (rows.where("_digest is not null").groupBy("_digest")
            .agg(F.min("_key").alias("_id"), F.first("_hashes").alias("_hashes"),
                 F.first("n_shingles").alias("_n")).checkpoint())
    groups = connected_components(candidate_links(sets.select("_id", "_hashes")))
    members = groups.withColumnRenamed("node", "_id").join(sets.select("_id", "_n"), "_id")
    parts = members.groupBy("component").agg(F.ceil(F.sum("_n") / TASK_SHINGLES).alias("_parts"))
    block = F.pmod(F.xxhash64("_id"), "_parts")
    others = F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda b: (b != block) | (F.col("_parts") == 1))
    dealt = (members.join(parts, "component").withColumn("_other", F.explode(others))
             .select("_id", F.xxhash64("component", F.least(block, "_other"), F.greatest(block, "_other"))
                     .alias("_task")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrow_text.whole_groups(batches, "_task"):
            batch = table.combine_chunks().to_batches()[0]
            task = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            for first, last in zip(cuts, cuts[1:]):
                owners, values, before = [], [], 0
                for part, data, bounds in arrow_text.blocks(batch.slice(first, last - first), 2):
                    owner, value = shingles(data, bounds)
                    owners.append(owner + before)
                    values.append(value)
                    before += part.num_rows
                ids = batch.column(1).slice(first, last - first).to_numpy()
                low = exact_links(np.concatenate(owners), np.concatenate(values), len(ids), percent)
                some = np.flatnonzero(low != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[low[some]])],
                                                 names=["src", "dst"])

    links = (source.join(dealt, F.col("_key") == F.col("_id")).select("_task", "_id", "_text")
             .repartition("_task").sortWithinPartitions("_task", "_id")
             .mapInArrow(settle, "src long, dst long"))
    final = (sets.select("_digest", "_id")
             .join(connected_components(links).withColumnRenamed("node", "_id"), "_id", "left")
             .select("_digest", F.coalesce("component", "_id").alias("_component")))
    component = F.coalesce("_component", "_key")
    return (rows.select("_key", "n_shingles", "_digest").join(final, "_digest", "left")
            .select(F.col("_key").alias(key), "n_shingles", component.alias("component_id"),
                    F.col("_key").eqNullSafe(component).alias("kept")))
