"""Spark jobs for an accounting and inventory sync.

The package turns landed XML response pages of an accounting application into
relational tables, keeps those tables current with keyed upserts, plans
replenishment (reorder points and maximum stock) from trailing-year demand and
bills of materials, and renders batched change requests for the accounting
application together with the reconciliation of its replies.

Subpackages:

* ``functions``  column expressions (time normalisation, number coercion, flags)
* ``sources``    landed pages, stored tables, JDBC publishing, error log
* ``operators``  entity maps, addresses, merges, queries, replenishment, write-back
* ``plans``      end-to-end jobs over a folder of tables (syncs, write-back rounds)
* ``streaming``  the page stream that keeps the tables current as pages land
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
