"""Stored tables: layouts, reading, appending with defaults, and bootstrap.

A folder of tables holds one Parquet dataset per table, named
``<folder>/<table>.parquet``.  Jobs never overwrite a dataset they read: each
run writes its outputs to a new folder, with the sync marks written last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwright.functions.columns import constant
from stockwright.session import new_run_dir

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS, DATE = T.TimestampNTZType(), T.DateType()

# Default time of a record that arrives without one, and of a mark that was never set.
NEVER = dt.datetime(1970, 1, 1, 12, 0, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INVENTORY = _schema(
    ("list_id", S), ("time_created", TS), ("time_modified", TS), ("name", S), ("sku", S),
    ("product_type", S), ("in_stock", D), ("on_order", D), ("on_sales_order", D), ("price", D),
    ("cost", D), ("details", S), ("purchase_order_details", S), ("uofm", S), ("is_active", I),
    ("reorder_point", I), ("max_inv", I), ("running_tally", D), ("edit_sequence", S),
    ("is_edited", I))
BOM = _schema(("id", L), ("list_id", S), ("reference_list_id", S), ("quantity", D))
ORDERS = _schema(
    ("txn_id", S), ("order_type", S), ("time_created", TS), ("time_modified", TS),
    ("txn_date", DATE), ("due_date", DATE), ("ship_date", DATE), ("terms_id", S),
    ("customer_list_id", S), ("ship_address_id", L), ("bill_address_id", L), ("ship_type_id", S),
    ("tax_code_id", S), ("sales_rep_id", S), ("ref_number", S), ("po_number", S),
    ("customer_full_name", S), ("fob", S), ("subtotal", D), ("sales_tax_total", D),
    ("sale_total", D), ("balance", D), ("is_pending", I), ("status", I), ("is_invoiced", I),
    ("notes", S))
ORDER_LINES = _schema(
    ("line_id", S), ("txn_id", S), ("item_list_id", S), ("description", S), ("quantity", D),
    ("rate", D), ("unit_of_measure", S), ("tax_code", S), ("unique_identifier", S),
    ("invoiced", I))
CUSTOMERS = _schema(
    ("list_id", S), ("time_created", TS), ("time_modified", TS), ("ship_address_id", L),
    ("bill_address_id", L), ("terms_id", S), ("tax_code_id", S), ("sales_rep_id", S),
    ("price_level_id", S), ("is_active", I), ("full_name", S), ("company_name", S),
    ("phone_number", S), ("alt_phone_number", S), ("fax_number", S), ("email_address", S),
    ("balance", D), ("credit_limit", D))
ADDRESSES = _schema(
    ("id", L), ("customer_list_id", S), ("address1", S), ("address2", S), ("address3", S),
    ("address4", S), ("address5", S), ("city", S), ("state", S), ("country", S),
    ("postal_code", S))
PRICE_LEVELS = _schema(("list_id", S), ("time_created", TS), ("time_modified", TS),
                       ("is_active", I), ("name", S), ("discount_rate", D))
SALES_TERMS = _schema(("list_id", S), ("time_created", TS), ("time_modified", TS),
                      ("is_active", I), ("name", S), ("days_due", I), ("discount_days", I),
                      ("discount_rate", D))
TAX_CODES = _schema(("list_id", S), ("tax_id", S), ("tax_type", S), ("time_created", TS),
                    ("time_modified", TS), ("is_active", I), ("is_taxable", I), ("name", S),
                    ("description", S), ("tax_rate", D))
SALES_REPS = _schema(("list_id", S), ("time_created", TS), ("time_modified", TS),
                     ("initial", S), ("is_active", I), ("name", S))
ORDER_LINKS = _schema(("id", L), ("base_id", S), ("link_id", S), ("link_type", S))
SYNC_MARKS = _schema(("id", L), ("mark_time", TS), ("config_key", S))
REORDER_PREFIXES = _schema(("id", L), ("prefix", S), ("divider", I))
ERROR_LOG = _schema(("level", I), ("source", S), ("ref_id", L), ("note", S))

# Layout of every target table, by stored name.
LAYOUTS: dict[str, T.StructType] = {
    "inventory_state": INVENTORY,
    "bom_state": BOM,
    "order_state": ORDERS,
    "order_line_state": ORDER_LINES,
    "customer_state": CUSTOMERS,
    "address_state": ADDRESSES,
    "price_level_state": PRICE_LEVELS,
    "sales_terms_state": SALES_TERMS,
    "tax_code_state": TAX_CODES,
    "sales_rep_state": SALES_REPS,
    "order_link_state": ORDER_LINKS,
    "sync_marks": SYNC_MARKS,
    "reorder_prefixes": REORDER_PREFIXES,
    "error_log": ERROR_LOG,
}

# Column defaults that differ from '' and 0, as the target layouts declare them.
DEFAULTS: dict[str, dict[str, object]] = {
    "inventory_state": {"uofm": "Ea", "is_active": 1, "max_inv": -1,
                        "time_created": NEVER, "time_modified": NEVER},
    "bom_state": {"quantity": 1.0},
    "order_state": {"order_type": "NA", "ship_address_id": -1, "bill_address_id": -1,
                    "is_pending": 1, "status": 1, "txn_date": dt.date(1000, 1, 1),
                    "due_date": dt.date(1000, 1, 1), "ship_date": dt.date(1000, 1, 1),
                    "time_created": NEVER, "time_modified": NEVER},
    "customer_state": {"ship_address_id": -1, "bill_address_id": -1, "is_active": 1,
                       "time_created": NEVER, "time_modified": NEVER},
    "price_level_state": {"is_active": 1, "time_created": NEVER, "time_modified": NEVER},
    "sales_terms_state": {"is_active": 1, "time_created": NEVER, "time_modified": NEVER},
    "tax_code_state": {"is_active": 1, "is_taxable": 1, "time_created": NEVER,
                       "time_modified": NEVER},
    "sales_rep_state": {"is_active": 1, "time_created": NEVER, "time_modified": NEVER},
    "sync_marks": {"mark_time": NEVER},
    "reorder_prefixes": {"divider": 4},
}

# Sync mark keys and reorder prefixes a new store starts with.
SEED_MARK_KEYS = ["inventory", "customers", "purchaseorders", "salesorders", "invoices", "estimates"]
SEED_PREFIXES = ["02", "03", "04", "06", "09", "15", "23", "26", "31", "33", "35", "36", "38", "57"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write a table into a run's output folder (a folder no plan reads from)."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_run(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """Write ``df`` into a new run folder and return it read back."""
    path = table_path(new_run_dir(spark, job), table)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def default_value(table: str, column: str, dtype: T.DataType) -> Column:
    """The layout default of one column: '' for text, 0 for numbers unless declared."""
    declared = DEFAULTS.get(table, {})
    if column in declared:
        return constant(declared[column]).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampNTZType,)):
        return constant(NEVER).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1000, 1, 1)).cast(dtype)
    return F.lit(0).cast(dtype)


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto a table's layout, filling missing columns with defaults."""
    layout = LAYOUTS[table]
    present = set(df.columns)
    cols = []
    for field in layout.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(default_value(table, field.name, field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], LAYOUTS[table])
