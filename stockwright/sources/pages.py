"""Landed response pages: parsing, status, quarantine and record unnesting.

One row of a page table is one whole XML response document,
``QBXML/QBXMLMsgsRs/<X>QueryRs`` with status attributes and, for paged
feeds, the iterator attributes, holding ``<X>Ret`` records.

Each page is parsed once with ``from_xml`` against an explicit schema (no
inference, so ``007`` stays ``007``).  Ill-formed pages fill the declared
corrupt-record column and yield no records.  Surrounding spaces of text are
kept.  Records of several tags on one page (item pages mix parts, assemblies
and services) come back as one array per tag; their document order is
recovered from the sequence of record start tags in the page, so every
record keeps its 1-based position among all records of its page.

Pages are independent, so parsing is spread over the pages' partitions and
never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S, True) for n in names]
    fields += [T.StructField(n, t, True) for n, t in nested.items()]
    return T.StructType(fields)


REF = _struct("ListID", "FullName")
ADDRESS = _struct("Addr1", "Addr2", "Addr3", "Addr4", "Addr5", "City", "State", "PostalCode",
                  "Country")

# Leaf fields read from item records (the three item kinds share one layout).
ITEM_LEAVES = ("ListID", "TimeCreated", "TimeModified", "EditSequence", "Name", "FullName",
               "IsActive", "SalesDesc", "SalesPrice", "PurchaseDesc", "AverageCost",
               "QuantityOnHand", "QuantityOnOrder", "QuantityOnSalesOrder", "ReorderPoint",
               "Max", "Sublevel", "IsTaxIncluded")
ITEM_RECORD = _struct(
    *ITEM_LEAVES,
    UnitOfMeasureSetRef=REF,
    ItemInventoryAssemblyLine=T.ArrayType(_struct("Quantity", ItemInventoryRef=REF)))

TXN_LINE = _struct("TxnLineID", "Desc", "Quantity", "UnitOfMeasure", "Rate", "Amount",
                   "SerialNumber", "LotNumber", "Invoiced",
                   ItemRef=REF, SalesTaxCodeRef=REF)
TXN_RECORD = _struct(
    "TxnID", "TimeCreated", "TimeModified", "EditSequence", "TxnNumber", "RefNumber", "TxnDate",
    "DueDate", "ShipDate", "FOB", "PONumber", "Subtotal", "SalesTaxTotal", "TotalAmount",
    "AppliedAmount", "BalanceRemaining", "IsManuallyClosed", "IsFullyInvoiced", "IsActive",
    "IsPending", "IsPaid", "Memo",
    CustomerRef=REF, TermsRef=REF, ShipMethodRef=REF, ItemSalesTaxRef=REF, SalesRepRef=REF,
    BillAddress=ADDRESS, ShipAddress=ADDRESS,
    LinkedTxn=T.ArrayType(_struct("TxnID", "TxnType")),
    SalesOrderLineRet=T.ArrayType(TXN_LINE),
    EstimateLineRet=T.ArrayType(TXN_LINE),
    InvoiceLineRet=T.ArrayType(TXN_LINE))

CUSTOMER_RECORD = _struct(
    "ListID", "TimeCreated", "TimeModified", "EditSequence", "Name", "FullName", "IsActive",
    "CompanyName", "Phone", "AltPhone", "Fax", "Email", "Balance", "CreditLimit",
    CustomerTypeRef=REF, TermsRef=REF, SalesRepRef=REF, ItemSalesTaxRef=REF,
    BillAddress=ADDRESS, ShipAddress=ADDRESS, ShipToAddress=T.ArrayType(ADDRESS))

LIST_RECORD = _struct(
    "ListID", "TimeCreated", "TimeModified", "EditSequence", "IsActive", "Name", "FullName",
    "StdDueDays", "StdDiscountDays", "DiscountPct", "IsTaxable", "Desc", "ItemDesc", "TaxRate",
    "Initial",
    ItemSalesTaxRef=REF, SalesRepEntityRef=REF)

REPLY_ITEM = _struct("ListID", "EditSequence", "Name", "ReorderPoint")


@dataclass(frozen=True)
class Feed:
    """One request kind: its response element and the record tags it returns."""
    request: str
    response: str
    record_tags: tuple[str, ...]
    config_key: str | None = None


# Every kind of item that the accounting application's item query can return.
ITEM_KINDS = ("ItemServiceRet", "ItemNonInventoryRet", "ItemOtherChargeRet", "ItemInventoryRet",
              "ItemInventoryAssemblyRet", "ItemFixedAssetRet", "ItemSubtotalRet", "ItemDiscountRet",
              "ItemPaymentRet", "ItemSalesTaxRet", "ItemSalesTaxGroupRet", "ItemGroupRet")
ITEM_FEED = Feed("ItemQueryRq", "ItemQueryRs", ITEM_KINDS, "inventory")
SALES_ORDER_FEED = Feed("SalesOrderQueryRq", "SalesOrderQueryRs", ("SalesOrderRet",), "salesorders")
ESTIMATE_FEED = Feed("EstimateQueryRq", "EstimateQueryRs", ("EstimateRet",), "estimates")
INVOICE_FEED = Feed("InvoiceQueryRq", "InvoiceQueryRs", ("InvoiceRet",), "invoices")
CUSTOMER_FEED = Feed("CustomerQueryRq", "CustomerQueryRs", ("CustomerRet",), "customers")
CUSTOMER_TYPE_FEED = Feed("CustomerTypeQueryRq", "CustomerTypeQueryRs", ("CustomerTypeRet",))
TERMS_FEED = Feed("TermsQueryRq", "TermsQueryRs", ("StandardTermsRet", "DateDrivenTermsRet"))
SALES_TAX_CODE_FEED = Feed("SalesTaxCodeQueryRq", "SalesTaxCodeQueryRs", ("SalesTaxCodeRet",))
ITEM_SALES_TAX_FEED = Feed("ItemSalesTaxQueryRq", "ItemSalesTaxQueryRs", ("ItemSalesTaxRet",))
SALES_REP_FEED = Feed("SalesRepQueryRq", "SalesRepQueryRs", ("SalesRepRet",))


@dataclass(frozen=True)
class PageTable:
    """A table of landed pages: its feeds and the layout shared by their records."""
    name: str
    feeds: tuple[Feed, ...]
    record_schema: T.StructType

    @property
    def record_tags(self) -> tuple[str, ...]:
        tags: list[str] = []
        for feed in self.feeds:
            tags += [t for t in feed.record_tags if t not in tags]
        return tuple(tags)


ITEM_PAGES = PageTable("item_pages", (ITEM_FEED,), ITEM_RECORD)
TXN_PAGES = PageTable("txn_pages", (SALES_ORDER_FEED, ESTIMATE_FEED, INVOICE_FEED), TXN_RECORD)
CUSTOMER_PAGES = PageTable("customer_pages", (CUSTOMER_FEED,), CUSTOMER_RECORD)
LIST_PAGES = PageTable("list_pages", (CUSTOMER_TYPE_FEED, TERMS_FEED, SALES_TAX_CODE_FEED,
                                      ITEM_SALES_TAX_FEED, SALES_REP_FEED), LIST_RECORD)
PAGE_TABLES = {t.name: t for t in (ITEM_PAGES, TXN_PAGES, CUSTOMER_PAGES, LIST_PAGES)}
PAGED_TABLES = (ITEM_PAGES, TXN_PAGES, CUSTOMER_PAGES)

# Item pages whose records ``unify_records`` has given one tag, with their own name as attribute.
RECORD_TAG, KIND_ATTRIBUTE = "ItemRecord", "_recordKind"
OPEN_ITEM_PAGES = PageTable("item_pages", (Feed("ItemQueryRq", "ItemQueryRs", (RECORD_TAG,), "inventory"),),
                            T.StructType([*ITEM_RECORD.fields, T.StructField(KIND_ATTRIBUTE, S, True)]))

STATUS_ATTRIBUTES = ("_requestID", "_statusCode", "_statusSeverity", "_statusMessage",
                     "_iteratorRemainingCount", "_iteratorID")
# Status codes that report success; 1 means the query matched nothing.
OK_CODE = 0
EMPTY_CODES = (1,)

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}

# Comments and CDATA sections are removed before record start tags are listed.
_NOISE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"


def _response_struct(feed: Feed, record_schema: T.StructType) -> T.StructType:
    fields = [T.StructField(a, S, True) for a in STATUS_ATTRIBUTES]
    fields += [T.StructField(tag, T.ArrayType(record_schema), True) for tag in feed.record_tags]
    return T.StructType(fields)


def page_schema(table: PageTable) -> T.StructType:
    """``from_xml`` schema of a page, starting below the ``QBXML`` root."""
    responses = T.StructType([T.StructField(f.response, _response_struct(f, table.record_schema), True)
                              for f in table.feeds])
    return T.StructType([T.StructField("QBXMLMsgsRs", responses, True),
                         T.StructField("_corrupt_record", S, True)])


# Attributes of a start tag; a quoted value may hold '>'.
ATTRIBUTES = r"""(?:\s(?:[^>"'/]|"[^"]*"|'[^']*')*+)?"""


def unify_records(pages: DataFrame) -> DataFrame:
    """Pages in which every element directly under the response is an ``ItemRecord``.

    The element's own name becomes an attribute, so that one schema reads kinds
    of record that nobody listed.  A match starts where the one before ended,
    and runs to the end tag of its name; a field of a record must not have the
    record's own name.  Pages that are not well-formed stay so.
    """
    page = F.regexp_replace("payload", r"(?s)<!--.*?-->", "")
    opening = rf"(?s)^(.*?<QBXMLMsgsRs{ATTRIBUTES}>\s*<[\w.:-]+{ATTRIBUTES}>)(.*)$"
    record = rf"(?s)\G\s*<([\w.:-]+)({ATTRIBUTES})(?:/>|>(.*?)</\1\s*>)"
    unified = F.regexp_replace(F.regexp_extract(page, opening, 2), record,
                               f'<{RECORD_TAG} {KIND_ATTRIBUTE[1:]}="$1"$2>$3</{RECORD_TAG}>')
    whole = F.when(page.rlike(opening), F.concat(F.regexp_extract(page, opening, 1), unified))
    return pages.withColumn("payload", F.coalesce(whole, page))


def record_start_tags(payload: Column, tags: tuple[str, ...]) -> Column:
    """Record tags in document order, read from the page's start tags."""
    pattern = "<(" + "|".join(tags) + r")[\s/>]"
    return F.regexp_extract_all(F.regexp_replace(payload, _NOISE, ""), F.lit(pattern), 1)


def text_after_root(payload: Column) -> Column:
    """Whether anything but space, comments and instructions follows the root element.

    The XML reader stops at the root's end tag, so it accepts such a page,
    which is not a well-formed document.
    """
    clean = F.regexp_replace(payload, _NOISE, "")
    rest = F.regexp_replace(clean, r"(?s)^.*?</QBXML\s*>|<\?.*?\?>", "")
    return clean.rlike(r"</QBXML\s*>") & rest.rlike(r"\S")


def tag_positions(order: Column, tag: str) -> Column:
    """1-based positions of one tag in the page's record tag sequence."""
    marked = F.transform(order, lambda x, i: F.when(x == F.lit(tag), i + 1))
    return F.filter(marked, lambda p: p.isNotNull())


def _ordered_records(resp: Column, tags: tuple[str, ...], order: Column,
                     positions: dict[str, Column]) -> Column:
    """One array of (record_pos, record_tag, rec) in document order.

    The k-th record of a tag's array sits at the k-th position of that tag in
    the page's tag sequence.  If the sequence disagrees with the parsed
    arrays, records keep the order of the arrays, tag by tag.
    """
    arrays = {t: F.coalesce(resp.getField(t), F.array()) for t in tags}
    total = None
    for a in arrays.values():
        total = F.size(a) if total is None else total + F.size(a)

    def placed(tag: str):
        return lambda r, p: F.struct(p.cast("int").alias("record_pos"),
                                     F.lit(tag).alias("record_tag"), r.alias("rec"))

    def tagged(tag: str):
        return lambda r: F.struct(F.lit(tag).alias("record_tag"), r.alias("rec"))

    pieces = [F.zip_with(a, positions[t], placed(t)) for t, a in arrays.items()]
    in_order = F.array_sort(F.concat(*pieces) if len(pieces) > 1 else pieces[0])
    by_tag = F.concat(*[F.transform(a, tagged(t)) for t, a in arrays.items()])
    fallback = F.transform(by_tag, lambda s, i: F.struct((i + 1).cast("int").alias("record_pos"),
                                                         s["record_tag"].alias("record_tag"),
                                                         s["rec"].alias("rec")))
    return F.when((total > 0) & (F.size(order) == total), in_order).otherwise(fallback)


def spread_pages(pages: DataFrame) -> DataFrame:
    """Pages hash-partitioned on ``page_id`` over all cores when the input has fewer partitions.

    XML parsing is CPU-bound per page; a page table landed as a few large
    files would otherwise be parsed by a few tasks.  Inputs already split at
    least as finely as the cluster's parallelism are left as they are, so at
    scale this adds no shuffle.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores, "page_id")


def parse_pages(pages: DataFrame, table: PageTable, keep_payload: bool = False,
                every_response: bool = False) -> DataFrame:
    """Parse every page once.

    Records are those of accepted pages, or with ``every_response`` also
    those that a response with another status carries.

    Output: page_id, feed, landed_at, page_no, well_formed, has_response,
    response (the response element's name), status_code, status_severity,
    status_message, iterator_id, remaining, accepted, failed, empty,
    record_count, records (array of record_pos, record_tag, rec), and
    payload when ``keep_payload``.

    The parse and the tag scan are projected first, and everything else reads
    their results, so neither is evaluated more than once per page.
    """
    pages = spread_pages(pages)
    x = F.from_xml(F.col("payload"), page_schema(table), XML_OPTIONS)
    base = ["page_id", "feed", "landed_at", "page_no"] + (["payload"] if keep_payload else [])
    # The parse runs inside a one-row generator: a filter on its results cannot
    # be pushed below a generator, so it never re-evaluates from_xml, while
    # filters on the page columns still reach the scan.
    parse = F.struct(x.alias("x"),
                     record_start_tags(F.col("payload"), table.record_tags).alias("_order"),
                     text_after_root(F.col("payload")).alias("_trailing"))
    scanned = pages.select(*base, F.inline_outer(F.array(parse)))
    parsed = scanned.select("*", *[tag_positions(F.col("_order"), t).alias(f"_at_{t}")
                                   for t in table.record_tags])
    msgs = F.col("x.QBXMLMsgsRs")
    resp_cols = [msgs.getField(f.response) for f in table.feeds]
    well_formed = (F.col("x").isNotNull() & F.col("x._corrupt_record").isNull()
                   & ~F.col("_trailing"))
    present = F.greatest(*[F.coalesce(c.isNotNull(), F.lit(False)) for c in resp_cols]) \
        if len(resp_cols) > 1 else resp_cols[0].isNotNull()

    def attribute(a: str) -> Column:
        vals = [c.getField(a) for c in resp_cols]
        return F.coalesce(*vals) if len(vals) > 1 else vals[0]
    name = None
    for f, c in zip(table.feeds, resp_cols):
        name = (F.when(c.isNotNull(), F.lit(f.response)) if name is None
                else name.when(c.isNotNull(), F.lit(f.response)))
    order = F.col("_order")
    records = None
    for f, c in zip(table.feeds, resp_cols):
        ordered = _ordered_records(c, f.record_tags, order,
                                   {t: F.col(f"_at_{t}") for t in f.record_tags})
        records = (F.when(c.isNotNull(), ordered) if records is None
                   else records.when(c.isNotNull(), ordered))
    code = attribute("_statusCode")
    out = parsed.select(
        *base,
        well_formed.alias("well_formed"),
        (well_formed & present).alias("has_response"),
        F.when(well_formed, name).alias("response"),
        F.when(well_formed, F.trim(code).try_cast("int")).alias("status_code"),
        F.when(well_formed, attribute("_statusSeverity")).alias("status_severity"),
        F.when(well_formed, attribute("_statusMessage")).alias("status_message"),
        F.when(well_formed, attribute("_iteratorID")).alias("iterator_id"),
        F.when(well_formed, F.trim(attribute("_iteratorRemainingCount")).try_cast("long"))
        .alias("remaining"),
        F.when(well_formed & present, records).alias("records"))
    accepted = F.col("has_response") & (F.col("status_code") == OK_CODE)
    empty = F.col("has_response") & F.col("status_code").isin(*EMPTY_CODES)
    return out.select(
        *base, "well_formed", "has_response", "response", "status_code", "status_severity",
        "status_message", "iterator_id", "remaining",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.coalesce(empty, F.lit(False)).alias("empty"),
        (~F.coalesce(accepted, F.lit(False)) & ~F.coalesce(empty, F.lit(False))).alias("failed"),
        (F.col("records") if every_response else F.when(accepted, F.col("records")))
        .alias("records"),
        F.coalesce(F.when(accepted, F.size("records")), F.lit(0)).alias("record_count"))


def page_outcome(status_code: Column, remaining: Column, has_response: Column) -> Column:
    """The page outcome: -10 with no readable response, -100000 + code on a non-zero
    code, otherwise the remaining count (0 if absent)."""
    code = F.coalesce(status_code, F.lit(0)).cast("long")
    return (F.when(~has_response, F.lit(-10).cast("long"))
            .when(code != 0, F.lit(-100000).cast("long") + code)
            .otherwise(F.coalesce(remaining, F.lit(0).cast("long"))))


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record of an accepted page (other pages carry no records).

    Output: page_id, feed, landed_at, page_no, record_pos, record_tag, rec.
    """
    # explode_outer, then a filter on its output: a plain explode makes the
    # optimizer infer a size(records) > 0 filter and push it below the parse,
    # which would evaluate from_xml a second time for every page.
    return (parsed.select("page_id", "feed", "landed_at", "page_no",
                          F.explode_outer("records").alias("r"))
            .filter(F.col("r").isNotNull())
            .select("page_id", "feed", "landed_at", "page_no", "r.record_pos", "r.record_tag",
                    "r.rec"))


def with_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Records cut down to some of their fields, so that a shuffle moves no others."""
    return records.withColumn("rec", F.struct(*[F.col("rec").getField(f).alias(f)
                                                for f in fields]))


def winning_versions(records: DataFrame, key: Column, time_modified: Column) -> DataFrame:
    """Per key, the version with the greatest TimeModified.

    Ties go to the later ``landed_at``, then the greater ``page_id``, then the
    later position.  Uses ``max_by``, which is pre-aggregated on the map side,
    so a key with very many versions is never gathered into one task.
    Output: the input's columns plus ``record_key``.
    """
    cols = [c for c in records.columns]
    keyed = records.withColumn("record_key", key).withColumn("_tm", time_modified)
    order = F.struct(F.col("_tm"), F.col("landed_at"), F.col("page_id"), F.col("record_pos"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    return (keyed.groupBy("record_key").agg(best.alias("w"))
            .select("record_key", *[F.col("w").getField(c).alias(c) for c in cols]))


def read_pages(spark, folder: str, table: PageTable) -> DataFrame:
    """Read one landed page table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table.name}.parquet")


def staged_pages(spark, folder: str, table: PageTable, keep_payload: bool = False) -> DataFrame:
    """Parse a folder's page table once and checkpoint the result.

    The checkpoint (in the shared checkpoint folder) cuts the lineage back to
    the XML text, so every table derived from the pages reads parsed columns
    and a lost executor never forces a re-parse of other partitions.
    """
    from stockwright.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return parse_pages(read_pages(spark, folder, table), table, keep_payload).checkpoint(eager=True)
