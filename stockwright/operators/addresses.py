"""The address dimension: get-or-create address rows and resolve records to ids.

An address key is the owning customer's ListID plus the nine address fields
(absent fields are '').  Fields compare ignoring case but not spaces; the
customer id compares exactly.  Stored ids never change; new keys get ids
above every stored id, numbered in key order.  An absent ship or bill address
is the owner's all-empty address, which therefore also gets a row.

Scale: candidate addresses are pre-aggregated per key on the map side before
their shuffle, so a customer whose many orders repeat one address never sends
all of them to one task; only distinct keys reach the anti join and the
numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.entities import ADDRESS_FIELDS, address_columns, r, text
from stockwright.operators.numbering import number_rows

FIELDS = [dst for dst, _ in ADDRESS_FIELDS]
KEY = ["customer_list_id"] + [f"_k_{f}" for f in FIELDS]


def with_match_key(df: DataFrame) -> DataFrame:
    """Add the case-folded key columns used to match addresses; a stored null counts as empty."""
    return df.select("*", *[F.lower(F.coalesce(F.col(f), F.lit(""))).alias(f"_k_{f}") for f in FIELDS])


def _owned(records: DataFrame, owner: Column, addresses: Column) -> DataFrame:
    """One row per element of an address array (all roles in one pass over the records)."""
    return (records.select(owner.alias("customer_list_id"), F.explode(addresses).alias("addr"))
            .select("customer_list_id", *address_columns(F.col("addr"))))


def record_addresses(txn_records: DataFrame | None, customer_records: DataFrame | None) -> DataFrame:
    """Every ship, bill and ship-to address of the given records, with its owner."""
    ship_and_bill = F.array(r("ShipAddress"), r("BillAddress"))
    parts = []
    if txn_records is not None:
        parts.append(_owned(txn_records, text_ref_owner(), ship_and_bill))
    if customer_records is not None:
        cust = customer_records.filter(F.col("record_tag") == "CustomerRet")
        ship_tos = F.coalesce(r("ShipToAddress"), F.array())
        parts.append(_owned(cust, text("ListID"), F.concat(ship_and_bill, ship_tos)))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def text_ref_owner() -> Column:
    """A transaction's address owner: its customer's ListID."""
    return F.coalesce(r("CustomerRef").getField("ListID"), F.lit(""))


def distinct_candidates(addresses: DataFrame) -> DataFrame:
    """One row per address key, spelled as the smallest spelling in binary order."""
    keyed = with_match_key(addresses)
    return (keyed.groupBy(*KEY).agg(F.min(F.struct(*[F.col(f) for f in FIELDS])).alias("_s"))
            .select(*KEY, *[F.col("_s").getField(f).alias(f) for f in FIELDS]))


def get_or_create(stored: DataFrame, addresses: DataFrame) -> DataFrame:
    """The address table after adding every key that matches no stored row."""
    stored_keys = with_match_key(stored).select(*KEY)
    new = distinct_candidates(addresses).join(stored_keys, KEY, "left_anti")
    top = stored.agg(F.max("id")).first()[0]
    numbered = number_rows(new, [F.col(c) for c in KEY] + [F.col(f) for f in FIELDS], "id",
                           start=(top or 0) + 1)
    return stored.unionByName(numbered.select(*stored.columns))


def address_ids(dimension: DataFrame) -> DataFrame:
    """Key to id; when several rows share a key, the smallest id."""
    return with_match_key(dimension).groupBy(*KEY).agg(F.min("id").alias("address_id"))


def resolve(keyed_records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Ship and bill address ids of records.

    ``keyed_records`` has record_key, owner and the two address structs
    ``ship`` and ``bill``; an id is -1 when no dimension row matches.
    """
    # written once, so that Spark can split an address that very many records share
    ids = address_ids(dimension).checkpoint()
    out = keyed_records
    for role in ("ship", "bill"):
        flat = out.select("*", F.col("owner").alias("customer_list_id"),
                          *address_columns(F.col(role)))
        flat = with_match_key(flat).drop(*FIELDS)
        out = (flat.join(ids, KEY, "left")
               .withColumn(f"{role}_address_id", F.coalesce(F.col("address_id"), F.lit(-1))
                           .cast("long"))
               .drop("address_id", *KEY))
    return out.drop("ship", "bill", "owner")


def txn_address_refs(txn_winners: DataFrame) -> DataFrame:
    """record_key, owner, ship, bill of winning transaction records."""
    return txn_winners.select(text("TxnID").alias("record_key"), text_ref_owner().alias("owner"),
                              r("ShipAddress").alias("ship"), r("BillAddress").alias("bill"))


def customer_address_refs(customer_winners: DataFrame) -> DataFrame:
    """record_key, owner, ship, bill of winning customer records."""
    return customer_winners.select(text("ListID").alias("record_key"), text("ListID").alias("owner"),
                                   r("ShipAddress").alias("ship"), r("BillAddress").alias("bill"))
