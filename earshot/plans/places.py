"""Default output locations for the named queries."""

from pyspark.sql import SparkSession

from earshot.execution import new_scratch_path
from earshot.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, warehouse_dir: str | None, base: str | None = None
) -> Warehouse:
    """Open a warehouse in ``warehouse_dir`` or a new scratch directory, seeded with the tables in ``base`` if given."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"), base)
