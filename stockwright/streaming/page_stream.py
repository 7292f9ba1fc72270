"""The page stream: item, transaction and customer pages applied as their files land.

Every run lists the page files and notes those that are new.  If one has another
time or size than when it was read, it was replaced; what its old rows changed
cannot be taken back, so the stream begins anew with the files that are there.
Files that are gone, such as archived ones, stay applied.  A stream reads these
notes, and each micro-batch is parsed once, cut down to the newest version of
each record and stored under its batch number.  Spark remembers in the stream's
checkpoint which notes it has read, and a batch that was stored before is not
stored again, so a run that dies at any point goes on where it stopped.

Batches that arrived since the last run are then merged with the versions kept
so far, which are as many as there are records, not pages.  From these the same
entity syncs as in the batch jobs make the stored tables: the greatest
``TimeModified`` wins, so the result does not depend on how the pages were cut
into batches, on a page that lands twice, or on an older version that lands
later.  A mark is held while its entity has a failed page, until a page with the
same id arrives whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import normalize_timestamp
from stockwright.operators import entities as ent
from stockwright.plans import sync
from stockwright.session import ensure_checkpoint_dir
from stockwright.sources import pages as pg
from stockwright.sources.outputs import files_of, finished, write_once
from stockwright.sources.tables import read_table

STREAMED_TABLES = (pg.ITEM_PAGES, pg.TXN_PAGES, pg.CUSTOMER_PAGES)
PAGE = "page_id long, feed string, landed_at timestamp_ntz, page_no int, payload string"
# By default a stream skips files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def default_state_dir(spark: SparkSession, folder: str) -> str:
    """The stream's progress and kept versions for one input folder.

    It lies under the shared checkpoint folder and is named after the input
    folder, so a rerun over the same folder resumes the same stream.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/stockwright-streams/pages-{tag}"


def note_arrivals(spark: SparkSession, source: str, notes: str, per_batch: int = 0) -> None:
    """Note the Parquet files of a page table that no earlier run has noted as they are now.

    Each file of notes is one micro-batch's work; ``per_batch`` limits the page files in it.
    """
    files, runs = files_of(spark, source), finished(spark, notes)
    if runs:
        files = files.join(spark.read.parquet(*runs.values()), files.columns, "left_anti")
    if not runs or not files.isEmpty():
        write_once(files.coalesce(1).sortWithinPartitions("modificationTime", "path"), notes, len(runs),
                   maxRecordsPerFile=per_batch)


def current_state(spark: SparkSession, source: str, folder: str) -> str:
    """The folder of the stream's present run through the files; a replaced file begins another."""
    begun = len(finished(spark, f"{folder}/restarts"))
    notes = finished(spark, f"{folder}/{begun}/arrivals")
    if notes:
        known = spark.read.parquet(*notes.values())
        here = files_of(spark, source)
        if not here.join(known, "path", "left_semi").join(known, here.columns, "left_anti").isEmpty():
            write_once(here, f"{folder}/restarts", begun)
            begun += 1
    return f"{folder}/{begun}"


def latest_pages(pages: DataFrame) -> DataFrame:
    """What the latest batch found of each page."""
    return ent.latest(pages, "page_id", ["batch"])


def newest_records(records: DataFrame) -> DataFrame:
    """The version of each record that the syncs would choose; of equal ones that of the latest batch.

    A transaction's id stands for one record of each kind, an item's for one whatever its kind.
    """
    item = F.col("record_tag").isin(*ent.ITEM_TAGS)
    key = F.struct(F.when(~item, F.col("record_tag")), F.coalesce("id", F.lit("")))
    return (ent.latest(records.where("time is not null").withColumn("_key", key), "_key",
                       ["time", "landed_at", "page_id", "batch", "record_pos"]).drop("_key"))


def page_states(parsed: DataFrame, batch: int) -> DataFrame:
    """What a batch found of its pages, with the text of those that are not well-formed."""
    return latest_pages(parsed.drop("records").withColumns({
        "payload": F.when(~F.col("well_formed"), F.col("payload")), "batch": F.lit(batch)}))


def record_versions(parsed: DataFrame, batch: int) -> DataFrame:
    """The newest version of each record in a batch."""
    return newest_records(pg.explode_records(parsed).withColumns({
        "id": F.coalesce(*[ent.r(key) for key in ("TxnID", "ListID") if key in parsed.schema["records"].dataType
                           .elementType["rec"].dataType.names]),
        "time": normalize_timestamp(ent.r("TimeModified")), "batch": F.lit(batch)}))


def store_batches(spark: SparkSession, source: str, table: pg.PageTable, folder: str,
                  keep: dict[str, Callable[[DataFrame, int], DataFrame]], per_batch: int = 0) -> str:
    """Read the page files that have arrived since the last run, in micro-batches.

    ``keep`` names what is stored of each batch, and makes it from the parsed pages.
    Returns the folder where it lies.
    """
    folder = current_state(spark, source, folder)
    notes = f"{folder}/arrivals"
    note_arrivals(spark, source, notes, per_batch)

    def store(arrived: DataFrame, batch: int) -> None:
        paths = [row.path for row in arrived.select("path").distinct().collect()]
        pages = spark.read.parquet(*paths) if paths else spark.createDataFrame([], PAGE)
        parsed = pg.parse_pages(pages, table, keep_payload=True).checkpoint()
        for name, made in keep.items():
            write_once(made(parsed, batch), f"{folder}/{name}/batches", batch)

    reader = (spark.readStream.schema("path string, modificationTime timestamp, length long")
              .option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true"))
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", 1)
    (reader.parquet(notes).writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return folder


def merge_batches(spark: SparkSession, folder: str, newest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What has been kept of all batches; only those stored since the last run are merged."""
    batches = {int(n): path for n, path in finished(spark, f"{folder}/batches").items()}
    merged = {int(n): path for n, path in finished(spark, f"{folder}/merged").items()}
    last, before = max(batches), max(merged, default=-1)
    if last > before:
        new = [path for n, path in batches.items() if n > before]
        rows = spark.read.parquet(*new, *(path for n, path in merged.items() if n == before))
        write_once(newest(rows), f"{folder}/merged", last)
    return spark.read.parquet(finished(spark, f"{folder}/merged")[str(last)])


def staged_table(spark: SparkSession, source: str, table: pg.PageTable, folder: str, per_batch: int = 0
                 ) -> tuple[DataFrame, DataFrame]:
    """Take in what has arrived of a page table; the kept pages as a (raw, parsed) pair for the syncs.

    Each record is on a page of its own, and the only other pages are those that failed.
    """
    folder = store_batches(spark, source, table, folder, {"pages": page_states, "records": record_versions}, per_batch)
    failed = merge_batches(spark, f"{folder}/pages", latest_pages).where("failed")
    records = merge_batches(spark, f"{folder}/records", newest_records)
    one = records.select("page_id", "feed", "landed_at", "page_no", F.lit(True).alias("well_formed"),
                         F.lit(False).alias("failed"),
                         F.array(F.struct("record_pos", "record_tag", "rec")).alias("records"))
    return (failed.where(~F.col("well_formed")).select("page_id", "feed", "landed_at", "page_no", "payload"),
            one.unionByName(failed.drop("payload", "batch"), allowMissingColumns=True))


def page_sources(folder: str) -> dict[str, str]:
    """Where each streamed page table of a folder lands."""
    return {t.name: f"{folder.rstrip('/')}/{t.name}.parquet" for t in STREAMED_TABLES}


def streaming_sync_paths(spark: SparkSession, folder: str, state_dir: str | None = None, per_batch: int = 0,
                         sources: dict[str, str] | None = None) -> dict[str, str]:
    """Take in the pages that have arrived and write the stored tables that they lead to.

    Returns the paths of the written tables (stored tables, error log,
    quarantine, sync summary and marks).
    """
    state_dir = state_dir or default_state_dir(spark, folder)
    sources = sources or page_sources(folder)
    with ThreadPoolExecutor(max_workers=len(STREAMED_TABLES)) as pool:
        pairs = pool.map(lambda t: staged_table(spark, sources[t.name], t, f"{state_dir}/{t.name}", per_batch),
                         STREAMED_TABLES)
        given = {t.name: pair for t, pair in zip(STREAMED_TABLES, pairs)}
    marks = read_table(spark, folder, "sync_marks")
    outcomes = sync.full_sync_outcomes(spark, folder, marks, given=given, lookups=False)
    return sync.write_outcomes(spark, outcomes, marks, "stream-sync")


def streaming_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory table after applying every landed page as a stream."""
    paths = streaming_sync_paths(spark, folder)
    return spark.read.parquet(paths["inventory_state"])
