"""Jobs over landed pages: records, entity maps, scans, status and profiles.

Every function takes a session and a folder of tables and returns a
DataFrame; nothing is collected.  Pages are parsed where they lie (no
shuffle); only the per-key winner choices and the distinct-value profiles
shuffle, and those pre-aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import as_double, as_int, constant, flag, normalize_timestamp, value_kind
from stockwright.operators import addresses as addr
from stockwright.operators import entities as ent
from stockwright.sources import pages as pg
from stockwright.sources.elements import field_counts, listed_paths, record_elements
from stockwright.sources.tables import read_table, write_run

ALL_PAGE_TABLES = (pg.ITEM_PAGES, pg.TXN_PAGES, pg.CUSTOMER_PAGES, pg.LIST_PAGES)


def records_of(spark: SparkSession, folder: str, table: pg.PageTable) -> DataFrame:
    """Exploded records of the accepted pages of one page table."""
    return pg.explode_records(pg.parse_pages(pg.read_pages(spark, folder, table), table))


def parsed_pages(spark: SparkSession, folder: str, table: pg.PageTable,
                 keep_payload: bool = False) -> DataFrame:
    return pg.parse_pages(pg.read_pages(spark, folder, table), table, keep_payload)


def _drop_order(df: DataFrame, *extra: str) -> DataFrame:
    return df.drop(*[c for c in ("landed_at", *extra) if c in df.columns])


# ---------------------------------------------------------------- items

def inventory_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item record occurrence of accepted item pages in the inventory layout."""
    return ent.inventory_items(records_of(spark, folder, pg.ITEM_PAGES))


def assembly_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per BOM line of every assembly record occurrence."""
    return ent.assembly_lines(records_of(spark, folder, pg.ITEM_PAGES))


def modified_since(spark: SparkSession, folder: str, config_key: str = "inventory") -> DataFrame:
    """Item record occurrences modified at or after the entity's sync mark (inclusive)."""
    recs = records_of(spark, folder, pg.ITEM_PAGES).select(
        "page_id", "record_pos", ent.text("ListID").alias("list_id"),
        normalize_timestamp(ent.r("TimeModified")).alias("time_modified"))
    mark = (read_table(spark, folder, "sync_marks").filter(F.col("config_key") == config_key)
            .agg(F.max("mark_time")).first()[0])
    kept = recs.filter(F.col("time_modified").isNotNull())
    if mark is None:
        return kept
    return kept.filter(F.col("time_modified") >= constant(mark))


# ---------------------------------------------------------------- transactions

def order_headers(kind: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return ent.order_headers(records_of(spark, folder, pg.TXN_PAGES), kind)
    job.__name__ = f"order_headers_{kind}"
    job.__doc__ = f"Header rows of every {ent.ORDER_TAGS[kind]} occurrence in accepted pages."
    return job


sales_order_headers = order_headers("SO")
estimate_headers = order_headers("ES")
invoice_headers = order_headers("IN")


def order_lines(kind: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return ent.order_lines(records_of(spark, folder, pg.TXN_PAGES), kind).drop("landed_at")
    job.__name__ = f"order_lines_{kind}"
    job.__doc__ = f"Line rows under every {ent.ORDER_TAGS[kind]} occurrence in accepted pages."
    return job


sales_order_lines = order_lines("SO")
estimate_lines = order_lines("ES")
invoice_lines = order_lines("IN")


def orders_union(spark: SparkSession, folder: str) -> DataFrame:
    """One header per transaction id, the newest version across all three feeds."""
    return ent.orders_union(records_of(spark, folder, pg.TXN_PAGES))


def txn_winners(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """The newest version of each landed transaction, with the named record fields only."""
    recs = records_of(spark, folder, pg.TXN_PAGES)
    recs = recs.filter(F.col("record_tag").isin(*ent.ORDER_TAGS.values()))
    recs = pg.with_fields(recs, "TxnID", "TimeModified", *fields)
    return pg.winning_versions(recs, ent.text("TxnID"), normalize_timestamp(ent.r("TimeModified")))


def stale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines that the newest landed version of their transaction no longer lists.

    The syncs never delete, so a line removed upstream stays in the line
    table.  For every transaction whose winning landed version replaces the
    stored header (it is not older than the stored one), this lists the
    stored lines whose line id that version does not carry.  Output: txn_id,
    line_id, item_list_id, quantity; stored copies of a line appear once.
    """
    winners = txn_winners(spark, folder, *ent.LINE_TAGS.values())
    listed = F.transform(F.coalesce(ent.record_lines(), F.array()),
                         lambda line: F.coalesce(line["TxnLineID"], F.lit("")))
    orders = read_table(spark, folder, "order_state").select(
        "txn_id", F.col("time_modified").alias("_stored_tm")).dropDuplicates(["txn_id"])
    tm = normalize_timestamp(ent.r("TimeModified"))
    replacing = (winners.select(F.col("record_key").alias("txn_id"), tm.alias("_tm"),
                                listed.alias("_listed"))
                 .join(orders, "txn_id", "left")
                 .filter(F.col("_stored_tm").isNull() | F.col("_tm").isNull()
                         | (F.col("_tm") >= F.col("_stored_tm")))
                 .select("txn_id", "_listed"))
    lines = (read_table(spark, folder, "order_line_state")
             .select("txn_id", "line_id", "item_list_id", "quantity")
             .dropDuplicates(["line_id"]))
    still_listed = F.coalesce(F.array_contains("_listed", F.col("line_id")), F.lit(False))
    return lines.join(replacing, "txn_id").filter(~still_listed).drop("_listed")


def order_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each transaction's winning version."""
    return ent.order_links(txn_winners(spark, folder, "LinkedTxn"))


def serial_or_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Serial or lot number of every sales-order and invoice line occurrence."""
    return ent.serial_or_lot_rows(records_of(spark, folder, pg.TXN_PAGES))


# ---------------------------------------------------------------- customers and lookups

def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer record occurrence in the customer layout."""
    return ent.customers(records_of(spark, folder, pg.CUSTOMER_PAGES))


def customer_ship_tos(spark: SparkSession, folder: str) -> DataFrame:
    """Every extra ship-to address of every customer record occurrence."""
    return ent.customer_ship_tos(records_of(spark, folder, pg.CUSTOMER_PAGES))


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    return records_of(spark, folder, pg.LIST_PAGES)


def price_levels(spark: SparkSession, folder: str) -> DataFrame:
    return ent.price_levels(list_records(spark, folder))


def sales_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ent.sales_terms(list_records(spark, folder)).select(
        "list_id", "is_active", "name", "days_due", "discount_days", "discount_rate")


def _tax_columns(df: DataFrame) -> DataFrame:
    return df.select("list_id", "tax_type", "tax_id", "is_active", "is_taxable", "name",
                     "description", "tax_rate")


def sales_tax_codes(spark: SparkSession, folder: str) -> DataFrame:
    return _tax_columns(ent.sales_tax_codes(list_records(spark, folder)))


def item_sales_taxes(spark: SparkSession, folder: str) -> DataFrame:
    return _tax_columns(ent.item_sales_taxes(list_records(spark, folder)))


def tax_codes_union(spark: SparkSession, folder: str) -> DataFrame:
    return _tax_columns(ent.tax_codes_union(list_records(spark, folder)))


def sales_reps(spark: SparkSession, folder: str) -> DataFrame:
    return ent.sales_reps(list_records(spark, folder)).select("list_id", "is_active", "initial",
                                                              "name")


# ---------------------------------------------------------------- addresses

def _feed_addresses(txn_recs: DataFrame, cust_recs: DataFrame) -> DataFrame:
    txns = txn_recs.filter(F.col("record_tag").isin(*ent.ORDER_TAGS.values()))
    return addr.record_addresses(txns, cust_recs)


def feed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every ship, bill and ship-to address of accepted transaction and customer records."""
    return _feed_addresses(records_of(spark, folder, pg.TXN_PAGES),
                           records_of(spark, folder, pg.CUSTOMER_PAGES))


def address_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The address table with a new row for every feed address matching no stored row.

    The table is written to a run folder and returned read back.
    """
    dimension = addr.get_or_create(read_table(spark, folder, "address_state"),
                                   feed_addresses(spark, folder))
    return write_run(spark, dimension, "address-dimension", "address_state")


def _customer_winners(recs: DataFrame) -> DataFrame:
    recs = recs.filter(F.col("record_tag") == "CustomerRet")
    return pg.winning_versions(recs, ent.text("ListID"), normalize_timestamp(ent.r("TimeModified")))


def address_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Ship and bill address ids of every winning transaction and customer record.

    The pages feed both the dimension and the winners, so each page table is
    parsed once and checkpointed rather than parsed twice.
    """
    txn_recs = pg.explode_records(pg.staged_pages(spark, folder, pg.TXN_PAGES))
    cust_recs = pg.explode_records(pg.staged_pages(spark, folder, pg.CUSTOMER_PAGES))
    dimension = addr.get_or_create(read_table(spark, folder, "address_state"),
                                   _feed_addresses(txn_recs, cust_recs))
    txns = txn_recs.filter(F.col("record_tag").isin(*ent.ORDER_TAGS.values()))
    winners = pg.winning_versions(txns, ent.text("TxnID"),
                                  normalize_timestamp(ent.r("TimeModified")))
    refs = addr.txn_address_refs(winners).unionByName(
        addr.customer_address_refs(_customer_winners(cust_recs)))
    return addr.resolve(refs, dimension).select("record_key", "ship_address_id",
                                                "bill_address_id")


# ---------------------------------------------------------------- scans and status

LINE_FIELDS = {"ItemInventoryAssemblyRet": "ItemInventoryAssemblyLine",
               "SalesOrderRet": "SalesOrderLineRet", "EstimateRet": "EstimateLineRet",
               "InvoiceRet": "InvoiceLineRet"}


def _scan(records: DataFrame, key_field: str, line_tags: dict[str, str]) -> DataFrame:
    lines = F.lit(0)
    for tag, field in line_tags.items():
        lines = F.when(F.col("record_tag") == tag,
                       F.coalesce(F.size(ent.r(field)), F.lit(0))).otherwise(lines)
    return records.select("page_id", "feed", "record_pos", "record_tag",
                          ent.text(key_field).alias("record_key"),
                          normalize_timestamp(ent.r("TimeModified")).alias("time_modified"),
                          lines.cast("int").alias("lines"))


def xml_paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the paged feeds with its key, modification time and line count."""
    items = _scan(records_of(spark, folder, pg.ITEM_PAGES), "ListID",
                  {"ItemInventoryAssemblyRet": "ItemInventoryAssemblyLine"})
    txns = _scan(records_of(spark, folder, pg.TXN_PAGES), "TxnID",
                 {t: f for t, f in LINE_FIELDS.items() if t != "ItemInventoryAssemblyRet"})
    custs = _scan(records_of(spark, folder, pg.CUSTOMER_PAGES), "ListID", {})
    return items.unionByName(txns).unionByName(custs)


def xml_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the unpaged lookup responses; any response not at status 0 yields nothing."""
    recs = list_records(spark, folder)
    name = F.when(F.col("record_tag") == "SalesRepRet", ent.text("Initial")).otherwise(
        ent.text("Name"))
    return recs.select("page_id", "feed", "record_pos", "record_tag",
                       ent.text("ListID").alias("list_id"), name.alias("name"),
                       flag(ent.r("IsActive")).alias("is_active"))


def every_element(spark: SparkSession, folder: str, table: pg.PageTable) -> DataFrame:
    """The records of one page table with all their elements, listed by a schema or not."""
    return record_elements(pg.read_pages(spark, folder, table), table)


def xml_column_shred(spark: SparkSession, folder: str) -> DataFrame:
    """Page text of every page table turned into nested records, with every field they hold.

    One row per record of an accepted page: source (page table), page_id, feed,
    record_pos, record_tag and ``fields``, an array of (path, value) with the
    elements that hold no others, in document order; the value is null for an empty
    one.  Prologs, processing instructions and comments are skipped.
    """
    out = None
    for table in ALL_PAGE_TABLES:
        fields = F.transform(F.filter("elements", lambda e: ~e["has_elements"]),
                             lambda e: F.struct(e["path"].alias("path"), e["value"].alias("value")))
        shred = every_element(spark, folder, table).select(
            F.lit(table.name).alias("source"), "page_id", "feed", "record_pos", "record_tag", fields.alias("fields"))
        out = shred if out is None else out.unionByName(shred)
    return out


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the landed records, at any depth, with how often and since when it occurs.

    Output: feed, path, records, filled, most (occurrences in one record), first_landed.
    """
    out = None
    for table in ALL_PAGE_TABLES:
        counts = field_counts(every_element(spark, folder, table))
        out = counts if out is None else out.unionByName(counts)
    return out


def unread_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of the catalog that no record schema reads, whose values reach no stored table."""
    known = [(feed.request, path) for table in ALL_PAGE_TABLES for feed in table.feeds
             for path in listed_paths(table)]
    listed = spark.createDataFrame(known, "feed string, path string")
    return field_catalog(spark, folder).join(listed, ["feed", "path"], "left_anti")


def response_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status, iterator, remaining count and outcome of every landed page."""
    out = None
    for table in ALL_PAGE_TABLES:
        p = parsed_pages(spark, folder, table)
        rows = p.select("page_id", "feed", "status_code", "status_message", "iterator_id",
                        "remaining",
                        pg.page_outcome(F.col("status_code"), F.col("remaining"),
                                        F.col("has_response")).alias("outcome"))
        out = rows if out is None else out.unionByName(rows)
    return out


def quarantined_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page that is not well-formed XML, with its raw text.

    Output: source (page table), page_id, feed, landed_at, payload.
    """
    out = None
    for table in ALL_PAGE_TABLES:
        p = parsed_pages(spark, folder, table, keep_payload=True)
        rows = p.filter(~F.col("well_formed")).select(
            F.lit(table.name).alias("source"), "page_id", "feed", "landed_at", "payload")
        out = rows if out is None else out.unionByName(rows)
    return out


def xml_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Pages set aside as ill-formed: page_id, feed, landed_at, payload.

    They are logged with their raw text at level 2 (error) in a quarantine
    table in a run folder, and returned from there.
    """
    logged = quarantined_pages(spark, folder).select(F.lit(2).alias("level"), "*")
    return write_run(spark, logged, "quarantine", "quarantine").drop("level", "source")


def unmapped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted pages that hold records of a kind no entity map reads.

    Such records reach no table, so this is the report that tells when a map
    is missing.  Output: source (page table), page_id, feed, record_tag (the
    first such kind on the page) and records (how many such records it has).
    """
    out = None
    for table in ALL_PAGE_TABLES:
        known = " or ".join(f"self::{tag}" for tag in table.record_tags)
        others = f"/QBXML/QBXMLMsgsRs/*/*[not({known})]"
        # XPath fails on ill-formed text, and a filter may be evaluated after it
        page = F.when(F.col("accepted"), F.col("payload"))
        rows = parsed_pages(spark, folder, table, keep_payload=True).select(
            F.lit(table.name).alias("source"), "page_id", "feed",
            F.xpath_string(page, F.lit(f"name({others}[1])")).alias("record_tag"),
            F.xpath_long(page, F.lit(f"count({others})")).alias("records"))
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.col("records") > 0)


def xml_path_extract(spark: SparkSession, folder: str) -> DataFrame:
    """First record id and status message of every page; null for an ill-formed page.

    The first record is the first element under the response (records keep
    their document order); its id is ListID, or TxnID for transactions.
    """
    out = None
    for table in ALL_PAGE_TABLES:
        p = pg.parse_pages(pg.read_pages(spark, folder, table), table, every_response=True)
        first = F.get("records", F.lit(0)).getField("rec")
        key = first.getField("TxnID") if table is pg.TXN_PAGES else first.getField("ListID")
        rows = p.select("page_id", "feed", F.when(F.col("well_formed"), key).alias("first_id"),
                        "status_message")
        out = rows if out is None else out.unionByName(rows)
    return out


def sync_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per paged feed: pages, failed, empty, records and the remaining count at the last page."""
    out = None
    for table in pg.PAGED_TABLES:
        p = parsed_pages(spark, folder, table)
        last = F.max_by(F.coalesce(F.col("remaining"), F.lit(-1)),
                        F.when(F.col("accepted"), F.struct("page_no", "landed_at", "page_id")))
        rows = p.groupBy("feed").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("failed"), 1)).alias("failed"),
            F.count(F.when(F.col("empty"), 1)).alias("empty"),
            F.sum("record_count").cast("long").alias("records"),
            last.alias("remaining"))
        rows = rows.withColumn("remaining", F.coalesce(F.col("remaining"), F.lit(-1)).cast("long"))
        out = rows if out is None else out.unionByName(rows)
    return out


def lost_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Places in a paged feed where records were announced but never received.

    Every page says how many records are still to come in its iterator's run.
    Between two received pages the count has to fall by the later one's records,
    and to zero by the run's end.  Output: feed, iterator_id, after_page (the
    last page before the gap), before_page (the one behind it, null at the end
    of a run) and lost, the number of missing records.  A window holds a few
    numbers for each page of one run.
    """
    out = None
    for table in pg.PAGED_TABLES:
        # XPath fails on ill-formed text, and a filter may be evaluated after it
        page = F.when(F.col("accepted"), F.col("payload"))
        received = (parsed_pages(spark, folder, table, keep_payload=True)
                    .select("feed", "iterator_id", "remaining", "landed_at", "page_id", "accepted",
                            F.xpath_long(page, F.lit("count(/QBXML/QBXMLMsgsRs/*/*)")).alias("records"))
                    .where("accepted and iterator_id is not null and remaining is not null"))
        out = received if out is None else out.unionByName(received)
    # a page that landed again takes the place of the one before
    last = (out.groupBy("feed", "iterator_id", "remaining")
            .agg(F.max_by(F.struct("page_id", "records"), F.struct("landed_at", "page_id")).alias("page")))
    run = Window.partitionBy("feed", "iterator_id").orderBy(F.desc("remaining"))
    behind = F.lead(F.struct("remaining", "page")).over(run)
    lost = F.col("remaining") - F.coalesce(F.col("behind.remaining") + F.col("behind.page.records"), F.lit(0))
    return (last.withColumn("behind", behind)
            .select("feed", "iterator_id", F.col("page.page_id").alias("after_page"),
                    F.col("behind.page.page_id").alias("before_page"), lost.alias("lost")).where("lost > 0"))


# ---------------------------------------------------------------- value profiles

def timestamp_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct TimeCreated or TimeModified text of item records and its value."""
    recs = records_of(spark, folder, pg.ITEM_PAGES)
    texts = recs.select(F.explode(F.array(ent.r("TimeCreated"), ent.r("TimeModified"))).alias("raw"))
    return (texts.filter(F.col("raw").isNotNull()).distinct()
            .select("raw", normalize_timestamp(F.col("raw")).alias("value")))


def numeric_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct Max text of part and assembly records, as double and as stored maximum."""
    recs = records_of(spark, folder, pg.ITEM_PAGES).filter(
        F.col("record_tag").isin("ItemInventoryRet", "ItemInventoryAssemblyRet"))
    raw = F.when(ent.r("Max") != "", ent.r("Max"))
    return (recs.select(raw.alias("raw")).distinct()
            .select("raw", as_double(F.col("raw")).alias("as_double"),
                    as_int(F.col("raw"), -1).alias("max_inv")))


def boolean_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct IsActive text of accepted item, customer and list records, and its flag."""
    texts = None
    for table in (pg.ITEM_PAGES, pg.CUSTOMER_PAGES, pg.LIST_PAGES):
        t = records_of(spark, folder, table).select(ent.r("IsActive").alias("raw"))
        texts = t if texts is None else texts.unionByName(t)
    return texts.distinct().select("raw", flag(F.col("raw")).alias("flag"))


# Version tokens are text even where they have digits only.
ALWAYS_TEXT = ("EditSequence",)
PROFILED_TAGS = ("ItemInventoryRet", "ItemInventoryAssemblyRet", "ItemServiceRet")


def value_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per item field and value kind, how many values of item records have that kind.

    Every element without child elements directly under an item record counts,
    including fields that the entity maps do not read.
    """
    records = every_element(spark, folder, pg.ITEM_PAGES).where(F.col("record_tag").isin(*PROFILED_TAGS))
    leaves = F.filter("elements", lambda e: ~e["has_elements"] & (F.size(F.split(e["path"], "/")) == 2))
    field, value = F.substring_index("leaf.path", "/", -1), F.coalesce("leaf.value", F.lit(""))
    kind = F.when(field.isin(*ALWAYS_TEXT), "STRING").otherwise(value_kind(value))
    return (records.select(F.explode(leaves).alias("leaf")).select(field.alias("field"), kind.alias("kind"))
            .groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n")))


# Fields that the entity maps read with a default ('' for text and ids, 0 for numbers and flags,
# 1970-01-01 for dates), by record kind; "A.B" is child B of element A.
_ITEM = ("Name", "FullName", "EditSequence", "IsActive", "UnitOfMeasureSetRef.FullName", "SalesDesc", "PurchaseDesc",
         "SalesPrice", "AverageCost", "QuantityOnHand", "QuantityOnOrder", "QuantityOnSalesOrder", "ReorderPoint", "Max")
_ORDER = ("CustomerRef.ListID", "CustomerRef.FullName", "TermsRef.ListID", "ItemSalesTaxRef.ListID", "SalesRepRef.ListID",
          "TxnDate", "DueDate", "RefNumber", "PONumber", "FOB", "Subtotal", "SalesTaxTotal")
_SHIPPED = ("ShipDate", "ShipMethodRef.ListID")
_TERMS = ("Name", "IsActive", "StdDueDays", "StdDiscountDays", "DiscountPct")
DEFAULTED_FIELDS = {
    pg.ITEM_PAGES: dict.fromkeys(ent.ITEM_TAGS, _ITEM),
    pg.TXN_PAGES: {
        "SalesOrderRet": (*_ORDER, *_SHIPPED, "TotalAmount", "IsManuallyClosed", "IsFullyInvoiced"),
        "EstimateRet": (*_ORDER, "TotalAmount", "IsActive"),
        "InvoiceRet": (*_ORDER, *_SHIPPED, "AppliedAmount", "BalanceRemaining", "IsPending", "IsPaid")},
    pg.CUSTOMER_PAGES: {
        "CustomerRet": ("FullName", "IsActive", "CustomerTypeRef.ListID", "TermsRef.ListID", "SalesRepRef.ListID",
                        "ItemSalesTaxRef.ListID", "CompanyName", "Phone", "AltPhone", "Fax", "Email", "Balance",
                        "CreditLimit")},
    pg.LIST_PAGES: {
        "CustomerTypeRet": ("Name", "IsActive"), "StandardTermsRet": _TERMS, "DateDrivenTermsRet": _TERMS,
        "SalesTaxCodeRet": ("Name", "IsActive", "IsTaxable", "Desc", "ItemSalesTaxRef.ListID"),
        "ItemSalesTaxRet": ("Name", "IsActive", "ItemDesc", "TaxRate"),
        "SalesRepRet": ("Initial", "IsActive", "SalesRepEntityRef.FullName")},
}


def _field_path(path: str):
    head, *rest = path.split(".")
    c = ent.r(head)
    for part in rest:
        c = c.getField(part)
    return c


def field_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, record kind and defaulted field: how many record occurrences of
    accepted pages leave the field absent or empty, so that the maps use the default.

    Output: feed, record_tag, field, records, absent, empty.  Each record
    becomes one row per field; the counts combine within each task before
    the (small) shuffle on the grouping keys.
    """
    cells = None
    for table, kinds in DEFAULTED_FIELDS.items():
        values = F.coalesce(*[
            F.when(F.col("record_tag").isin(*[tag for tag in kinds if kinds[tag] == fields]), F.array(*[
                F.struct(F.lit(f).alias("field"), _field_path(f).alias("value")) for f in fields]))
            for fields in dict.fromkeys(kinds.values())])
        part = records_of(spark, folder, table).select("feed", "record_tag",
                                                       F.inline(values))
        cells = part if cells is None else cells.unionByName(part)
    return cells.groupBy("feed", "record_tag", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("absent"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty"))
