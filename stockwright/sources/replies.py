"""Write-back replies: batch outcomes and the item records the replies return.

A write-back batch sends one modification document (``kind='mod'``) holding
one ``ItemInventoryModRq`` or ``ItemInventoryAssemblyModRq`` per item, and,
when it passes, one item query (``kind='refetch'``) that returns the items'
current records with their fresh ``EditSequence`` tokens.

A batch passes when its modification reply is well-formed and every request
reply in it has status code 0.  When a batch has several modification
replies, the one landed last (ties: greater ``reply_id``) decides.

Replies are parsed once with ``from_xml`` against an explicit schema, so
tokens such as ``0012`` stay text.  Replies are independent rows and parse
where they lie; the only shuffles are the per-batch and per-item choices,
both pre-aggregated with ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.sources.pages import XML_OPTIONS, record_start_tags, tag_positions

S = T.StringType()
REPLY_ITEM = T.StructType([T.StructField(n, S, True)
                           for n in ("ListID", "EditSequence", "Name", "ReorderPoint", "Max")])
ITEM_RET_TAGS = ("ItemInventoryRet", "ItemInventoryAssemblyRet")
MOD_RS_TAGS = ("ItemInventoryModRs", "ItemInventoryAssemblyModRs")
STATUS = [T.StructField(a, S, True) for a in ("_requestID", "_statusCode", "_statusSeverity",
                                              "_statusMessage")]
MOD_RS = T.StructType(STATUS + [T.StructField(t, REPLY_ITEM, True) for t in ITEM_RET_TAGS])
QUERY_RS = T.StructType(STATUS + [T.StructField(t, T.ArrayType(REPLY_ITEM), True)
                                  for t in ITEM_RET_TAGS])
REPLY_SCHEMA = T.StructType([
    T.StructField("QBXMLMsgsRs", T.StructType(
        [T.StructField(t, T.ArrayType(MOD_RS), True) for t in MOD_RS_TAGS]
        + [T.StructField("ItemQueryRs", QUERY_RS, True)]), True),
    T.StructField("_corrupt_record", S, True)])


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per reply with its parse: reply_id, batch_id, write_round, kind,
    landed_at, well_formed, requests (array of request_tag, status_code, item),
    refetched (array of item_pos, item_tag, item)."""
    x = F.from_xml(F.col("payload"), REPLY_SCHEMA, XML_OPTIONS)
    base = ["reply_id", "batch_id", "write_round", "kind", "landed_at"]
    # A one-row generator keeps filters on the result from parsing again (as for pages).
    parse = F.struct(x.alias("x"),
                     record_start_tags(F.col("payload"), ITEM_RET_TAGS).alias("_order"))
    staged = replies.select(*base, F.inline_outer(F.array(parse)))
    well_formed = F.col("x").isNotNull() & F.col("x._corrupt_record").isNull()
    msgs = F.col("x.QBXMLMsgsRs")

    def request(tag: str) -> Column:
        return F.transform(F.coalesce(msgs.getField(tag), F.array()),
                           lambda rs: F.struct(
                               F.lit(tag).alias("request_tag"),
                               F.trim(rs.getField("_statusCode")).try_cast("int").alias("status_code"),
                               rs.getField("_statusMessage").alias("status_message"),
                               F.coalesce(*[rs.getField(t) for t in ITEM_RET_TAGS]).alias("item")))

    query = msgs.getField("ItemQueryRs")

    def fetched(tag: str) -> Column:
        items = F.coalesce(query.getField(tag), F.array())
        return F.zip_with(items, tag_positions(F.col("_order"), tag),
                          lambda it, p: F.struct(p.cast("int").alias("item_pos"),
                                                 F.lit(tag).alias("item_tag"), it.alias("item")))

    return staged.select(
        *base, well_formed.alias("well_formed"),
        F.when(well_formed, F.concat(*[request(t) for t in MOD_RS_TAGS])).alias("requests"),
        F.when(well_formed, F.array_sort(F.concat(*[fetched(t) for t in ITEM_RET_TAGS])))
        .alias("refetched"))


def batch_outcomes(parsed: DataFrame) -> DataFrame:
    """Per batch: batch_id, write_round, requests, failed, passed (from its deciding mod reply)."""
    mods = parsed.filter(F.col("kind") == "mod").select(
        "batch_id", "write_round", "landed_at", "reply_id", "well_formed",
        F.coalesce(F.size("requests"), F.lit(0)).cast("int").alias("requests"),
        F.coalesce(F.size(F.filter("requests", lambda q: F.coalesce(q["status_code"], F.lit(-1))
                                   != 0)), F.lit(0)).cast("int").alias("failed"))
    mods = mods.withColumn("requests", F.when(F.col("well_formed"), F.col("requests")).otherwise(0))
    best = F.max_by(F.struct("write_round", "requests", "failed", "well_formed", "reply_id"),
                    F.struct("landed_at", "reply_id"))
    return (mods.groupBy("batch_id").agg(best.alias("b"))
            .select("batch_id", "b.write_round", "b.requests", "b.failed",
                    (F.col("b.well_formed") & (F.col("b.failed") == 0)).alias("passed"),
                    F.col("b.reply_id").alias("deciding_reply_id")))


def failed_requests(parsed: DataFrame) -> DataFrame:
    """Every request reply with a non-zero status: reply_id, batch_id, request_pos,
    status_code, status_message, list_id (when the reply names one)."""
    return (parsed.filter(F.col("kind") == "mod")
            .select("reply_id", "batch_id", F.posexplode("requests").alias("pos", "q"))
            .filter(F.coalesce(F.col("q.status_code"), F.lit(-1)) != 0)
            .select("reply_id", "batch_id", (F.col("pos") + 1).alias("request_pos"),
                    F.col("q.status_code").alias("status_code"),
                    F.col("q.status_message").alias("status_message"),
                    F.col("q.item.ListID").alias("list_id")))


def _latest_per_item(rows: DataFrame, fields: list[str]) -> DataFrame:
    best = F.max_by(F.struct(*fields), F.struct("landed_at", "reply_id", "item_pos"))
    return (rows.groupBy("list_id").agg(best.alias("w"))
            .select("list_id", *[F.col(f"w.{f}").alias(f) for f in fields]))


def refreshed_tokens(parsed: DataFrame, rounds: tuple[str, ...] = ("max_clear", "reorder")
                     ) -> DataFrame:
    """Fresh tokens from refetch replies of passed batches: list_id, edit_sequence."""
    passed = batch_outcomes(parsed).filter("passed").select("batch_id")
    items = (parsed.filter((F.col("kind") == "refetch") & F.col("write_round").isin(*rounds))
             .join(passed, "batch_id", "left_semi")
             .select("reply_id", "landed_at", F.explode("refetched").alias("r"))
             .select("reply_id", "landed_at", F.col("r.item_pos").alias("item_pos"),
                     F.coalesce(F.col("r.item.ListID"), F.lit("")).alias("list_id"),
                     F.coalesce(F.col("r.item.EditSequence"), F.lit("")).alias("edit_sequence")))
    return _latest_per_item(items, ["edit_sequence"])


def confirmed_renames(parsed: DataFrame) -> DataFrame:
    """Names and tokens that passed rename batches confirmed: list_id, name, edit_sequence."""
    passed = batch_outcomes(parsed).filter("passed").select("batch_id")
    items = (parsed.filter((F.col("kind") == "mod") & (F.col("write_round") == "rename"))
             .join(passed, "batch_id", "left_semi")
             .select("reply_id", "landed_at", F.posexplode("requests").alias("item_pos", "q"))
             .filter(F.col("q.item").isNotNull())
             .select("reply_id", "landed_at", "item_pos",
                     F.coalesce(F.col("q.item.ListID"), F.lit("")).alias("list_id"),
                     F.coalesce(F.col("q.item.Name"), F.lit("")).alias("name"),
                     F.coalesce(F.col("q.item.EditSequence"), F.lit("")).alias("edit_sequence")))
    return _latest_per_item(items, ["name", "edit_sequence"])
