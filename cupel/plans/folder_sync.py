"""Loading a folder of CSV files into any table, again whenever a file is overwritten."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, substr

from cupel.sources.csv_files import CsvLayout, failed_files, parse_file_records
from cupel.sources.text_files import list_files, read_data_lines
from cupel.storage.folders import FileVersion, Folder
from cupel.storage.scratch import materialize, create_scratch_folder
from cupel.storage.warehouse import Warehouse
from cupel.tables import FAILED_FILES, SEEN_FILES, Table

_VERSION = list(FileVersion._fields)


class FolderLoader:
    """Appends the files of ``layout`` below ``bucket`` to ``target``. A bad file fails whole and alone.

    Besides the layout's fields, ``target`` may have the columns ``object_name`` (the path below the bucket),
    ``load_pass`` and ``loaded_at``. Any other column of it is left null.
    """

    def __init__(
        self, warehouse: Warehouse, bucket: str, layout: CsvLayout, target: Table
    ):
        self.warehouse = warehouse
        self.layout = layout
        self.target = target
        self.bucket = Folder(warehouse.spark, bucket)
        warehouse.declare(target, FAILED_FILES, SEEN_FILES)

    def load_all(self) -> DataFrame:
        """Load every file, seen before or not. Log the files that failed, and return them."""
        with self._listing() as listing:
            return self._load(listing)

    def sync(self) -> None:
        """Load the files that are new, or whose modification time or size has changed, since the last pass.

        A pass notes its files first and logs its failures last, so one that was stopped is finished here.
        """
        warehouse = self.warehouse
        seen = warehouse.read(SEEN_FILES).filter(
            col("target_table") == str(self.target)
        )
        last = seen.agg(F.max("load_pass")).first()[0] or 0
        with self._listing() as listing:
            if last and not warehouse.has_load(FAILED_FILES, self._load_id(last)):
                # The files that no longer stand as they were noted belong to the next pass.
                self._load(
                    listing.join(
                        seen.filter(col("load_pass") == last), _VERSION, "left_semi"
                    ),
                    last,
                )

            new = listing.join(seen, _VERSION, "left_anti")
            if not new.isEmpty():
                noted = new.withColumns(
                    {"target_table": lit(str(self.target)), "load_pass": lit(last + 1)}
                )
                self._load(
                    warehouse.append(SEEN_FILES, noted, self._load_id(last + 1)),
                    last + 1,
                )

    @contextmanager
    def _listing(self) -> Iterator[DataFrame]:
        spark = self.warehouse.spark
        start = f"{self.bucket}/{self.layout.prefix}"
        scratch = create_scratch_folder(spark)
        try:
            below = list_files(
                Folder(spark, start.rpartition("/")[0]), self.layout.suffix, scratch
            )
            yield below.filter(col("file").startswith(start))
        finally:
            scratch.delete()

    def _load_id(self, load_pass: int) -> str:
        return f"{self.target}-pass-{load_pass}"

    def _load(self, files: DataFrame, load_pass: int | None = None) -> DataFrame:
        scratch = create_scratch_folder(self.warehouse.spark)
        load_id = load_pass and self._load_id(load_pass)
        try:
            lines = read_data_lines(self.bucket, files, scratch)
            failed = materialize(failed_files(lines, self.layout), scratch)
            origin = {
                "object_name": substr("file", lit(len(f"{self.bucket}/") + 1)),
                "load_pass": lit(load_pass),
                "loaded_at": current_timestamp(),
            }
            others = [
                name
                for name in self.target.columns
                if name not in self.layout.schema.names
            ]
            records = parse_file_records(lines, failed, self.layout)
            records = records.withColumns(
                {name: origin.get(name, lit(None)) for name in others}
            )
            self.warehouse.append(self.target, records, load_id)
            return self.warehouse.append(FAILED_FILES, failed, load_id)
        finally:
            scratch.delete()
