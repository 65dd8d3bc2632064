"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from cupel.storage.folders import Folder, ManagedFolder

# A Parquet row group cannot be split across tasks, so keep row groups small in intermediate files.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": "50000"}


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = ManagedFolder(get_shared_folder(spark), "cupel-")
    folder.create()
    folder.delete_on_exit()
    return folder


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to a scratch ``folder`` (a new one by default) and read it back, so it is computed only once.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    path = str(ManagedFolder(folder or create_scratch_folder(df.sparkSession), "rows-"))
    df.write.options(**SPLITTABLE_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
