"""Entity maps: landed records to the columns of the target tables.

Each function takes the exploded records of accepted pages (see
``sources.pages.explode_records``: page_id, feed, landed_at, page_no,
record_pos, record_tag, rec) and returns rows in the target layout.  Only
direct children of a record are read, so a service item's price nested under
``SalesOrPurchase`` gives 0 and its description ''.

Business rules kept on purpose, though they look odd:

* an estimate's status is 1 - flag(IsActive), so an active estimate has 0;
* an invoice's pending flag is 1 - flag(IsPending);
* an invoice's sale total is its applied amount, and only invoices carry an
  open balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import (as_date, as_double, as_int, flag, inverted_flag,
                                           normalize_timestamp, ref_id, ref_name, serial_or_lot,
                                           text_or_empty)
from stockwright.sources.pages import ITEM_KINDS

REC = "rec"
ORDER_TAGS = {"SO": "SalesOrderRet", "ES": "EstimateRet", "IN": "InvoiceRet"}
LINE_TAGS = {"SO": "SalesOrderLineRet", "ES": "EstimateLineRet", "IN": "InvoiceLineRet"}
ITEM_TAGS = ITEM_KINDS
ASSEMBLY_TAG = "ItemInventoryAssemblyRet"


def r(field: str) -> Column:
    return F.col(REC).getField(field)


def text(field: str) -> Column:
    return text_or_empty(r(field))


def times() -> list[Column]:
    return [normalize_timestamp(r("TimeCreated")).alias("time_created"),
            normalize_timestamp(r("TimeModified")).alias("time_modified")]


def latest(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``order`` (pre-aggregated with max_by)."""
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(key).agg(best.alias("_w"))
            .select(key, *[F.col("_w").getField(c).alias(c) for c in cols]))


# ---------------------------------------------------------------- items

def inventory_columns() -> list[Column]:
    """The inventory layout computed from an item record."""
    return [
        text("ListID").alias("list_id"), *times(),
        text("Name").alias("name"), text("FullName").alias("sku"),
        F.col("record_tag").alias("product_type"),
        as_double(r("QuantityOnHand")).alias("in_stock"),
        as_double(r("QuantityOnOrder")).alias("on_order"),
        as_double(r("QuantityOnSalesOrder")).alias("on_sales_order"),
        as_double(r("SalesPrice")).alias("price"),
        as_double(r("AverageCost")).alias("cost"),
        text("SalesDesc").alias("details"),
        text("PurchaseDesc").alias("purchase_order_details"),
        ref_name(r("UnitOfMeasureSetRef")).alias("uofm"),
        flag(r("IsActive")).alias("is_active"),
        as_int(r("ReorderPoint"), 0).alias("reorder_point"),
        as_int(r("Max"), -1).alias("max_inv"),
        F.lit(0.0).alias("running_tally"),
        text("EditSequence").alias("edit_sequence"),
        F.lit(0).alias("is_edited"),
    ]


def inventory_items(records: DataFrame, tags: tuple[str, ...] = ITEM_TAGS) -> DataFrame:
    """Every item record occurrence flattened to the inventory columns."""
    return (records.filter(F.col("record_tag").isin(*tags))
            .select("page_id", "record_pos", *inventory_columns()))


def assembly_lines(records: DataFrame) -> DataFrame:
    """One (component, assembly, quantity) row per BOM line of an assembly record."""
    return (records.filter(F.col("record_tag") == ASSEMBLY_TAG)
            .select("page_id", "record_pos", text("ListID").alias("reference_list_id"),
                    F.posexplode(r("ItemInventoryAssemblyLine")).alias("pos", "line"))
            .select("page_id", "record_pos", (F.col("pos") + 1).cast("int").alias("line_pos"),
                    ref_id(F.col("line.ItemInventoryRef")).alias("list_id"),
                    "reference_list_id",
                    as_double(F.col("line.Quantity")).alias("quantity")))


# ---------------------------------------------------------------- transactions

def order_header_columns(kind: str | None = None) -> list[Column]:
    """The order header layout; ``kind`` fixes SO, ES or IN, else it follows the tag."""
    tag = F.col("record_tag")

    def per_kind(so: Column, es: Column, inv: Column) -> Column:
        if kind is not None:
            return {"SO": so, "ES": es, "IN": inv}[kind]
        return (F.when(tag == ORDER_TAGS["SO"], so).when(tag == ORDER_TAGS["ES"], es)
                .when(tag == ORDER_TAGS["IN"], inv))

    order_type = (F.lit(kind) if kind is not None else
                  per_kind(F.lit("SO"), F.lit("ES"), F.lit("IN")))
    ship_date = as_date(r("ShipDate"))
    return [
        text("TxnID").alias("txn_id"), order_type.alias("order_type"), *times(),
        as_date(r("TxnDate")).alias("txn_date"), as_date(r("DueDate")).alias("due_date"),
        per_kind(ship_date, F.lit("1970-01-01").cast("date"), ship_date).alias("ship_date"),
        ref_id(r("TermsRef")).alias("terms_id"),
        ref_id(r("CustomerRef")).alias("customer_list_id"),
        per_kind(ref_id(r("ShipMethodRef")), F.lit(""), ref_id(r("ShipMethodRef")))
        .alias("ship_type_id"),
        ref_id(r("ItemSalesTaxRef")).alias("tax_code_id"),
        ref_id(r("SalesRepRef")).alias("sales_rep_id"),
        text("RefNumber").alias("ref_number"), text("PONumber").alias("po_number"),
        ref_name(r("CustomerRef")).alias("customer_full_name"), text("FOB").alias("fob"),
        as_double(r("Subtotal")).alias("subtotal"),
        as_double(r("SalesTaxTotal")).alias("sales_tax_total"),
        per_kind(as_double(r("TotalAmount")), as_double(r("TotalAmount")),
                 as_double(r("AppliedAmount"))).alias("sale_total"),
        per_kind(F.lit(0.0), F.lit(0.0), as_double(r("BalanceRemaining"))).alias("balance"),
        per_kind(F.lit(1), F.lit(1), inverted_flag(r("IsPending"))).alias("is_pending"),
        per_kind(inverted_flag(r("IsManuallyClosed")), inverted_flag(r("IsActive")),
                 inverted_flag(r("IsPaid"))).alias("status"),
        per_kind(flag(r("IsFullyInvoiced")), F.lit(1), F.lit(1)).alias("is_invoiced"),
        r("Memo").alias("notes"),
    ]


def order_headers(records: DataFrame, kind: str) -> DataFrame:
    """Header rows of one transaction kind (SO, ES or IN), every occurrence kept."""
    return (records.filter(F.col("record_tag") == ORDER_TAGS[kind])
            .select("page_id", "record_pos", *order_header_columns(kind)))


def record_lines() -> Column:
    """The line array of a transaction record, whichever kind it is.

    The kinds share one line layout, so all lines come out of one pass over
    the records, and the pages behind them are parsed once.
    """
    lines = None
    for k, field in LINE_TAGS.items():
        mine = F.col("record_tag") == ORDER_TAGS[k]
        lines = F.when(mine, r(field)) if lines is None else lines.when(mine, r(field))
    return lines


def order_lines(records: DataFrame, kind: str | None = None,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Line rows directly under transaction records; ``kind`` None takes all three.

    Output: page_id, landed_at, record_pos, line_pos, the ``carry`` columns of
    the record and the line layout.
    """
    kinds = [kind] if kind else list(ORDER_TAGS)
    lines = (records.filter(F.col("record_tag").isin(*[ORDER_TAGS[k] for k in kinds]))
             .select("page_id", "landed_at", "record_pos", "record_tag", *carry,
                     text("TxnID").alias("txn_id"),
                     F.posexplode(record_lines()).alias("pos", "line")))
    ln, tag = F.col("line"), F.col("record_tag")
    unique = serial_or_lot(ln.getField("SerialNumber"), ln.getField("LotNumber"))
    return lines.select(
        "page_id", "landed_at", "record_pos", (F.col("pos") + 1).cast("int").alias("line_pos"),
        *carry, text_or_empty(ln.getField("TxnLineID")).alias("line_id"), "txn_id",
        ref_id(ln.getField("ItemRef")).alias("item_list_id"),
        text_or_empty(ln.getField("Desc")).alias("description"),
        as_double(ln.getField("Quantity")).alias("quantity"),
        as_double(ln.getField("Rate")).alias("rate"),
        text_or_empty(ln.getField("UnitOfMeasure")).alias("unit_of_measure"),
        ref_id(ln.getField("SalesTaxCodeRef")).alias("tax_code"),
        F.when(tag == ORDER_TAGS["ES"], F.lit("")).otherwise(unique).alias("unique_identifier"),
        F.when(tag == ORDER_TAGS["SO"], as_int(ln.getField("Invoiced"), 0)).otherwise(F.lit(0))
        .alias("invoiced"))


def serial_or_lot_rows(records: DataFrame) -> DataFrame:
    """Serial or lot number of every sales-order and invoice line."""
    numbered = records.filter(F.col("record_tag") != ORDER_TAGS["ES"])
    return order_lines(numbered).select("page_id", "record_pos", "line_pos", "line_id", "unique_identifier")


def order_links(winners: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Directed links from each winning transaction record to the ones linked to it."""
    return (winners.select(*carry, text("TxnID").alias("base_id"),
                           F.posexplode(r("LinkedTxn")).alias("pos", "link"))
            .select(*carry, "base_id", (F.col("pos") + 1).cast("int").alias("link_pos"),
                    text_or_empty(F.col("link.TxnID")).alias("link_id"),
                    text_or_empty(F.col("link.TxnType")).alias("link_type")))


def orders_union(records: DataFrame) -> DataFrame:
    """One header row per transaction id over all three kinds.

    The winner is chosen across the kinds together: greatest TimeModified,
    then later landed_at, greater page_id, later position.  Records become
    header rows before the shuffle, so their lines never move.
    """
    headers = (records.filter(F.col("record_tag").isin(*ORDER_TAGS.values()))
               .select(*LATEST, *order_header_columns()))
    return latest(headers, "txn_id", ["time_modified", *LATEST]).drop(*LATEST)


# ---------------------------------------------------------------- customers

def customer_columns() -> list[Column]:
    return [
        text("ListID").alias("list_id"), *times(),
        ref_id(r("TermsRef")).alias("terms_id"),
        ref_id(r("ItemSalesTaxRef")).alias("tax_code_id"),
        ref_id(r("SalesRepRef")).alias("sales_rep_id"),
        ref_id(r("CustomerTypeRef")).alias("price_level_id"),
        flag(r("IsActive")).alias("is_active"),
        text("FullName").alias("full_name"), text("CompanyName").alias("company_name"),
        text("Phone").alias("phone_number"), text("AltPhone").alias("alt_phone_number"),
        text("Fax").alias("fax_number"), text("Email").alias("email_address"),
        as_double(r("Balance")).alias("balance"),
        as_double(r("CreditLimit")).alias("credit_limit"),
    ]


def customers(records: DataFrame) -> DataFrame:
    """Every customer record occurrence mapped to the customer columns."""
    return (records.filter(F.col("record_tag") == "CustomerRet")
            .select("page_id", "record_pos", *customer_columns()))


ADDRESS_FIELDS = [("address1", "Addr1"), ("address2", "Addr2"), ("address3", "Addr3"),
                  ("address4", "Addr4"), ("address5", "Addr5"), ("city", "City"),
                  ("state", "State"), ("country", "Country"), ("postal_code", "PostalCode")]


def address_columns(addr: Column) -> list[Column]:
    """The nine address fields of an address element; absent fields are ''."""
    return [text_or_empty(addr.getField(src)).alias(dst) for dst, src in ADDRESS_FIELDS]


def customer_ship_tos(records: DataFrame) -> DataFrame:
    """Each extra ship-to address of each customer record."""
    return (records.filter(F.col("record_tag") == "CustomerRet")
            .select("page_id", "record_pos", text("ListID").alias("customer_list_id"),
                    F.posexplode(r("ShipToAddress")).alias("pos", "addr"))
            .select("page_id", "record_pos", (F.col("pos") + 1).cast("int").alias("ship_to_pos"),
                    "customer_list_id", *address_columns(F.col("addr"))))


# ---------------------------------------------------------------- lookup lists

LATEST = ["landed_at", "page_id", "record_pos"]


def _lookup(records: DataFrame, tags: tuple[str, ...], cols: list[Column]) -> DataFrame:
    rows = (records.filter(F.col("record_tag").isin(*tags))
            .select(*LATEST, text("ListID").alias("list_id"), *cols))
    return latest(rows, "list_id", LATEST).drop(*LATEST)


def price_levels(records: DataFrame) -> DataFrame:
    """Customer types as price levels; the discount rate is always 0."""
    return _lookup(records, ("CustomerTypeRet",),
                   [*times(), flag(r("IsActive")).alias("is_active"), text("Name").alias("name"),
                    F.lit(0.0).alias("discount_rate")])


def sales_terms(records: DataFrame, tags: tuple[str, ...] = ("StandardTermsRet",
                                                           "DateDrivenTermsRet")) -> DataFrame:
    """Payment terms: due days, discount days (numbers truncated) and discount rate."""
    return _lookup(records, tags,
                   [*times(), flag(r("IsActive")).alias("is_active"), text("Name").alias("name"),
                    as_int(r("StdDueDays"), 0).alias("days_due"),
                    as_int(r("StdDiscountDays"), 0).alias("discount_days"),
                    as_double(r("DiscountPct")).alias("discount_rate")])


def sales_tax_codes(records: DataFrame) -> DataFrame:
    """Sales tax codes, type ST, pointing at their tax item; the rate is 0."""
    return _lookup(records, ("SalesTaxCodeRet",),
                   [*times(), F.lit("ST").alias("tax_type"),
                    ref_id(r("ItemSalesTaxRef")).alias("tax_id"),
                    flag(r("IsActive")).alias("is_active"), flag(r("IsTaxable")).alias("is_taxable"),
                    text("Name").alias("name"), text("Desc").alias("description"),
                    F.lit(0.0).alias("tax_rate")])


def item_sales_taxes(records: DataFrame) -> DataFrame:
    """Sales tax items, type IT, carrying the rate; always taxable."""
    return _lookup(records, ("ItemSalesTaxRet",),
                   [*times(), F.lit("IT").alias("tax_type"), F.lit("").alias("tax_id"),
                    flag(r("IsActive")).alias("is_active"), F.lit(1).alias("is_taxable"),
                    text("Name").alias("name"), text("ItemDesc").alias("description"),
                    as_double(r("TaxRate")).alias("tax_rate")])


def tax_codes_union(records: DataFrame) -> DataFrame:
    """ST codes and IT items in one table; on a key clash the IT row wins."""
    st = sales_tax_codes(records)
    it = item_sales_taxes(records)
    return st.join(it.select("list_id"), "list_id", "left_anti").unionByName(it)


def sales_reps(records: DataFrame) -> DataFrame:
    """Sales reps with their initials and the name of the person behind them."""
    return _lookup(records, ("SalesRepRet",),
                   [*times(), flag(r("IsActive")).alias("is_active"),
                    text("Initial").alias("initial"),
                    ref_name(r("SalesRepEntityRef")).alias("name")])
