"""Table access helpers and reject reason labels shared by the jobs."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.operators.access import get_column_tags, tag_columns
from cupel.session import run_concurrently
from cupel.sources.inputs import INITIAL_STATE_INPUTS, read_input
from cupel.storage.warehouse import Warehouse
from cupel.tables import Table


class RejectReasons(NamedTuple):
    """The reason label logged for each type of rejected record."""

    name_missing: str = "name_missing"
    email_malformed: str = "email_malformed"
    signup_in_future: str = "signup_in_future"
    customer_unknown: str = "customer_unknown"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a bronze, silver or quarantine table from ``data_dir``, a directory of input tables or a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(table):
        return warehouse.read(table)
    return tag_columns(
        read_input(spark, data_dir, INITIAL_STATE_INPUTS[table]),
        get_column_tags(table.schema),
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's columns that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in table.fields
    ]
    return spark.range(1).limit(0).select(columns)


class SeededWarehouse(Warehouse):
    """A copy-on-write warehouse whose bronze, silver and quarantine tables are seeded from ``data_dir``.

    ``data_dir`` is never modified. A table is read from there until it is replaced, declared or appended
    to; the last two copy the seed data in first. Subsequent reads use the warehouse's own table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        super().__init__(spark, root)
        self.data_dir = data_dir

    def read(self, table: Table) -> DataFrame:
        return (
            read_table(self.spark, self.data_dir, table)
            if self._is_untouched(table)
            else super().read(table)
        )

    def declare(self, *tables: Table) -> None:
        tables_to_seed = [table for table in tables if self._is_untouched(table)]
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, table, self.read(table))
                for table in tables_to_seed
            )
        )
        super().declare(*(table for table in tables if table not in tables_to_seed))

    def _is_untouched(self, table: Table) -> bool:
        return table in INITIAL_STATE_INPUTS and not self.exists(table)
