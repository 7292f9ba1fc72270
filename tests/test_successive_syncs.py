"""A sync keeps stored customers and links that do not arrive again (rows are made up for the test)."""
import os

from stockwright.plans import sync
from stockwright.sources.tables import with_defaults


def test_stored_customers_and_links_stay(spark, small, tmp_path):
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), tmp_path / name)
    folder = str(tmp_path)
    old = spark.createDataFrame([("OLD", "Old customer")], "list_id string, full_name string")
    with_defaults(old, "customer_state").write.parquet(f"{folder}/customer_state.parquet")
    spark.createDataFrame([(5, "OLDTXN", "X", "SO")], "id long, base_id string, link_id string, link_type string"
                          ).write.parquet(f"{folder}/order_link_state.parquet")
    customers = [r.list_id for r in sync.customer_sync(spark, folder).collect()]
    assert "OLD" in customers and len(customers) == len(set(customers)) > 1
    links = sync.orders_sync_outcomes(spark, folder, ("SO",))[0].extra["order_link_state"].collect()
    assert (5, "OLDTXN") in {(r.id, r.base_id) for r in links}
    assert len({r.id for r in links}) == len(links) > 1
