"""Publishing stored tables to a relational database over JDBC, with a read-back check.

Each table is written with ``DataFrame.write.jdbc`` in batched inserts from
every partition at once (``batchsize`` rows per round trip, ``numPartitions``
connections at most), replacing earlier contents by truncation so that the
target's column types and grants survive.  Merging happens in Spark first (the
keyed upserts of ``operators.merge``); the database only receives whole tables.

Reading back is split into parallel ranges so that no single task pulls a
whole table: on the numeric ``id`` for tables that have one, and on
boundaries of the string key, taken from a bounded sample, for the others.
The check compares the rows read back with the input as multisets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column that splits each stored table into read ranges, and whether it is numeric.
RANGE_KEYS: dict[str, tuple[str, bool]] = {
    "inventory_state": ("list_id", False),
    "bom_state": ("id", True),
    "order_state": ("txn_id", False),
    "order_line_state": ("line_id", False),
    "address_state": ("id", True),
    "sync_marks": ("id", True),
    "reorder_prefixes": ("id", True),
}
SAMPLE_ROWS = 20000


def publish(df: DataFrame, url: str, table: str, properties: dict[str, str],
            batch_size: int = 10000, max_connections: int = 64) -> None:
    """Replace the contents of a database table with ``df``."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    (out.write.mode("overwrite").option("truncate", "true")
     .option("batchsize", str(batch_size)).option("numPartitions", str(max_connections))
     .jdbc(url, table, properties=properties))


def string_range_predicates(keys: DataFrame, column: str, parts: int) -> list[str]:
    """WHERE clauses that cover every value of a string column in ``parts`` ranges.

    Boundaries come from a sample of at most ``SAMPLE_ROWS`` keys, so only a
    bounded list reaches the driver.  Nulls go to the first range.
    """
    total = keys.count()
    if total == 0 or parts <= 1:
        return ["1 = 1"]
    fraction = min(1.0, SAMPLE_ROWS / total)
    sample = [r[0] for r in keys.select(column).where(F.col(column).isNotNull())
              .sample(fraction=fraction, seed=7).orderBy(column).limit(SAMPLE_ROWS).collect()]
    cuts = sorted({sample[(i * len(sample)) // parts] for i in range(1, parts)} if sample else set())
    quoted = ["'" + c.replace("'", "''") + "'" for c in cuts]
    if not quoted:
        return ["1 = 1"]
    preds = [f"{column} < {quoted[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(quoted, quoted[1:])]
    preds.append(f"{column} >= {quoted[-1]}")
    return preds


def read_back(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              source: DataFrame, parts: int = 16) -> DataFrame:
    """Read a published table in ``parts`` parallel ranges of its range key."""
    column, numeric = RANGE_KEYS.get(table, (None, False))
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if numeric:
        lo, hi = source.agg(F.min(column), F.max(column)).first()
        if lo is None:
            return spark.read.jdbc(url, table, properties=properties)
        return spark.read.jdbc(url, table, column=column, lowerBound=int(lo),
                               upperBound=int(hi) + 1, numPartitions=parts,
                               properties=properties)
    preds = string_range_predicates(source, column, parts)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when the two tables hold the same rows as multisets (nulls equal nulls)."""
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def publish_and_verify(spark: SparkSession, folder: str, url: str, properties: dict[str, str],
                       tables: tuple[str, ...] = tuple(RANGE_KEYS)) -> DataFrame:
    """Publish each stored table of a folder and read it back.

    One row per table: table_name, rows_written, rows_read, equal.
    """
    rows = []
    for name in tables:
        df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        publish(df, url, name, properties)
        back = read_back(spark, url, name, properties, df)
        rows.append((name, df.count(), back.count(), same_rows(df, back)))
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read bigint, equal boolean")
