"""Reference SQL for the stored-table jobs, written for an embedded SQL engine.

Each constant states in plain SQL what one job of ``plans.stored`` returns
over the stored tables (registered as views under their table names), with
the default parameters.  The tests run them next to the Spark jobs and
compare the results row for row.
"""

# The replenishment plan, step by step, with as_of 2026-06-01 00:00:00.
REPLENISHMENT_STEPS = """
WITH window_orders AS (
  SELECT txn_id FROM order_state
  WHERE order_type = 'SO'
    AND time_created > TIMESTAMP '2025-06-01 00:00:00'
    AND time_created < TIMESTAMP '2026-06-01 00:00:00'),
distinct_lines AS (
  SELECT line_id, any_value(txn_id) AS txn_id, any_value(item_list_id) AS item_list_id,
         any_value(quantity) AS quantity
  FROM order_line_state GROUP BY line_id),
demand AS (
  SELECT l.item_list_id AS list_id, SUM(CAST(l.quantity AS DECIMAL(18, 6))) AS t
  FROM distinct_lines l JOIN window_orders o ON o.txn_id = l.txn_id
  WHERE l.item_list_id IN (SELECT list_id FROM inventory_state)
  GROUP BY l.item_list_id),
direct AS (
  SELECT i.*, d.t AS sold_t, COALESCE(d.t, 0) AS tt,
         CASE WHEN d.t IS NOT NULL AND i.reorder_point <> d.t / 4 THEN 1 ELSE 0 END AS e1,
         CASE WHEN d.t IS NULL THEN i.reorder_point ELSE CAST(round(d.t / 4) AS INTEGER) END AS rp1
  FROM inventory_state i LEFT JOIN demand d ON d.list_id = i.list_id),
raised AS (
  SELECT *, CASE WHEN max_inv > -1 THEN
              CASE WHEN tt > rp1 THEN CAST(round(greatest(CAST(max_inv AS DECIMAL(18, 6)), tt)) AS INTEGER)
                   ELSE greatest(max_inv, 4 * rp1) END
            ELSE max_inv END AS mx2
  FROM direct),
bom AS (SELECT DISTINCT list_id, reference_list_id, quantity FROM bom_state),
components AS (
  SELECT b.list_id, SUM(CAST(b.quantity AS DECIMAL(18, 6)) * a.tt) AS c
  FROM bom b JOIN direct a ON a.list_id = b.reference_list_id
  WHERE b.list_id IN (SELECT list_id FROM inventory_state)
  GROUP BY b.list_id),
rolled AS (
  SELECT r.*, c.c,
         CASE WHEN c.c IS NOT NULL AND r.rp1 <> (c.c + r.tt) / 4 THEN 1 ELSE r.e1 END AS e3,
         CASE WHEN c.c IS NOT NULL THEN CAST(round((c.c + r.tt) / 4) AS INTEGER) ELSE r.rp1 END AS rp3
  FROM raised r LEFT JOIN components c ON c.list_id = r.list_id),
planned AS (
  SELECT *, CASE WHEN mx2 > -1 AND mx2 < rp3 THEN 4 * rp3 ELSE mx2 END AS mx4 FROM rolled),
changes AS (
  SELECT p.list_id, p.name, p.edit_sequence, p.rp3 AS reorder_point, p.mx4 AS max_inv
  FROM planned p
  WHERE p.e3 = 1 AND p.product_type = 'ItemInventoryRet'
    AND substring(p.name, 1, 2) IN (SELECT prefix FROM reorder_prefixes))
"""

REPLENISHMENT_PLAN_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, CAST(tt AS DOUBLE) AS running_tally, rp3 AS reorder_point, mx4 AS max_inv,
       e3 AS is_edited
FROM planned"""

TRAILING_YEAR_DEMAND_SQL = REPLENISHMENT_STEPS + """
SELECT list_id AS item_list_id, CAST(t AS DOUBLE) AS demand FROM demand"""

REORDER_POINT_DIRECT_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, CAST(tt AS DOUBLE) AS running_tally, rp1 AS reorder_point, e1 AS is_edited
FROM direct"""

MAX_STOCK_RAISE_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, mx2 AS max_inv FROM raised WHERE max_inv > -1"""

COMPONENT_DEMAND_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, CAST(c AS DOUBLE) AS component_demand FROM components"""

REORDER_POINT_ROLLUP_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, rp3 AS reorder_point, e3 AS is_edited FROM rolled WHERE c IS NOT NULL"""

MAX_STOCK_REPAIR_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, mx2 AS max_before, rp3 AS reorder_point, 4 * rp3 AS max_inv
FROM rolled WHERE mx2 > -1 AND mx2 < rp3"""

REORDER_CHANGES_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, name, edit_sequence, reorder_point FROM changes"""

MAX_CLEAR_CHANGES_SQL = REPLENISHMENT_STEPS + """
SELECT list_id, edit_sequence, max_inv FROM changes WHERE max_inv > -1"""

CHANGE_BATCHES_SQL = REPLENISHMENT_STEPS + """
SELECT list_id,
       CAST(ceil(row_number() OVER (ORDER BY list_id) / 100.0) AS INTEGER) AS batch_no,
       CAST((row_number() OVER (ORDER BY list_id) - 1) % 100 + 1 AS INTEGER) AS position
FROM changes"""

SELECT_WHERE_SQL = """
SELECT txn_id, customer_list_id, balance FROM order_state
WHERE order_type = 'IN' AND balance <> 0"""

UPDATE_WHERE_SQL = """
SELECT * REPLACE (CASE WHEN order_type = 'ES' AND status <> 0 THEN 0 ELSE status END AS status)
FROM order_state"""

LIKE_SEARCH_SQL = """
SELECT list_id, name FROM inventory_state
WHERE (name ILIKE '%valve%' OR sku ILIKE '%valve%' OR details ILIKE '%valve%') AND is_active = 1
ORDER BY list_id DESC LIMIT 50"""

NEWEST_FIRST_PAGE_SQL = """
SELECT * FROM address_state ORDER BY id DESC LIMIT 50"""

PART_RENAMES_SQL = """
SELECT list_id, name,
       CASE WHEN length(name) >= 31 THEN substring(name, 1, 2) || '*' || substring(name, 4)
            ELSE '1' || name END AS new_name,
       edit_sequence
FROM inventory_state
WHERE is_active = 1 AND product_type = 'ItemInventoryRet' AND substring(name, 3, 1) = '-'"""

UPDATE_OR_INSERT_SQL = """
SELECT id, config_key,
       CASE WHEN config_key = 'inventory' THEN TIMESTAMP '2026-06-30 00:00:00' ELSE mark_time END
         AS mark_time
FROM sync_marks
UNION ALL
SELECT (SELECT COALESCE(max(id), 0) + 1 FROM sync_marks), 'inventory', TIMESTAMP '2026-06-30 00:00:00'
WHERE NOT EXISTS (SELECT 1 FROM sync_marks WHERE config_key = 'inventory')"""

# References of stored tables that point at no row of the table they name.
DANGLING_REFERENCES_SQL = """
SELECT DISTINCT 'line_item' AS reference, line_id AS from_key, item_list_id AS missing_key
FROM order_line_state
WHERE item_list_id <> '' AND item_list_id NOT IN (SELECT list_id FROM inventory_state)
UNION ALL
SELECT DISTINCT 'line_order', line_id, txn_id FROM order_line_state
WHERE txn_id NOT IN (SELECT txn_id FROM order_state)
UNION ALL
SELECT DISTINCT 'order_ship_address', txn_id, CAST(ship_address_id AS VARCHAR) FROM order_state
WHERE ship_address_id <> -1 AND ship_address_id NOT IN (SELECT id FROM address_state)
UNION ALL
SELECT DISTINCT 'order_bill_address', txn_id, CAST(bill_address_id AS VARCHAR) FROM order_state
WHERE bill_address_id <> -1 AND bill_address_id NOT IN (SELECT id FROM address_state)
UNION ALL
SELECT DISTINCT 'bom_component', CAST(id AS VARCHAR), list_id FROM bom_state
WHERE list_id NOT IN (SELECT list_id FROM inventory_state)
UNION ALL
SELECT DISTINCT 'bom_assembly', CAST(id AS VARCHAR), reference_list_id FROM bom_state
WHERE reference_list_id NOT IN (SELECT list_id FROM inventory_state)"""

# Job name to its reference SQL.
REFERENCE_SQL = {
    "replenishment_plan": REPLENISHMENT_PLAN_SQL,
    "trailing_year_demand": TRAILING_YEAR_DEMAND_SQL,
    "reorder_point_direct": REORDER_POINT_DIRECT_SQL,
    "max_stock_raise": MAX_STOCK_RAISE_SQL,
    "component_demand": COMPONENT_DEMAND_SQL,
    "reorder_point_rollup": REORDER_POINT_ROLLUP_SQL,
    "max_stock_repair": MAX_STOCK_REPAIR_SQL,
    "reorder_changes": REORDER_CHANGES_SQL,
    "max_clear_changes": MAX_CLEAR_CHANGES_SQL,
    "change_batches": CHANGE_BATCHES_SQL,
    "select_where": SELECT_WHERE_SQL,
    "update_where": UPDATE_WHERE_SQL,
    "like_search": LIKE_SEARCH_SQL,
    "newest_first_page": NEWEST_FIRST_PAGE_SQL,
    "part_renames": PART_RENAMES_SQL,
    "update_or_insert": UPDATE_OR_INSERT_SQL,
    "dangling_references": DANGLING_REFERENCES_SQL,
}
