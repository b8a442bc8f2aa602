"""Storage-bin inventory analytics on Spark.

Reports, CSV intake, bulk bin actions, an append-only audit ledger and
integrity checks over a six-table inventory schema, written as DataFrame
jobs that plan the same way on one machine and on a large cluster.
"""

from binledger.sources.tables import Inventory, load_inventory, read_table

__all__ = ["Inventory", "load_inventory", "read_table"]
