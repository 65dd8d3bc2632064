"""Read and write token ids as flat files that a trainer can memory-map.

A directory contains shards in ascending ``doc_id`` order and a Parquet ``manifest`` that lists them:

- ``<shard>.bin``: the concatenated token ids of the shard's documents, as little-endian unsigned integers of
  ``id_bytes`` bytes, with no header.
- ``<shard>.idx``: little-endian unsigned 64-bit token offsets, one per document, followed by the total.
- ``<shard>.arrow``: the ``doc_id`` of each document, as an Arrow IPC file.

The manifest's ``first_token`` and ``first_document`` are prefix sums over the preceding shards,
so shards can be written independently. The manifest is written last and lists only files from
successful task attempts.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from cupel.llm.arrays import to_binary_array, iter_row_blocks
from cupel.llm.encoding import ENCODE_BYTES, Vocabulary, encoder_for
from cupel.llm.frames import (
    select_id_and_text,
    configure_workers,
    materialize,
    workspace,
)
from cupel.operators.sorting import sort_evenly
from cupel.storage.folders import Folder

_MANIFEST_SCHEMA = (
    "shard int, name string, id_bytes int, n_documents long, n_tokens long"
)
_DOC_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int = 0
) -> DataFrame:
    """Write tokenized ``docs``, each followed by ``end_id``, to a new or empty directory and return the manifest.

    ``path`` must be accessible to pyarrow from every executor: a shared mount, HDFS or an
    object store. Null or empty text is written as just ``end_id``. Null ids sort first, rows with the
    same id are ordered by text hash, and duplicate rows are preserved. Other columns are dropped.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = str(folder.create())
    sorted_docs = sort_evenly(
        select_id_and_text(docs).withColumn("text_key", xxhash64("text")),
        ["doc_id", "text_key"],
    )
    with workspace(spark) as work_dir:
        shards = materialize(
            sorted_docs.mapInArrow(
                lambda batches: _write_shard(batches, uri, vocabulary, end_id),
                _MANIFEST_SCHEMA,
            ),
            work_dir,
        )
        # An unpartitioned window is safe here: there is at most one row per shuffle partition.
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_columns = {
            "first_document": coalesce(
                F.sum("n_documents").over(preceding_shards), lit(0)
            ),
            "first_token": coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)),
        }
        shards.withColumns(offset_columns).write.parquet(f"{uri}/manifest")
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, which has one row per shard."""
    return spark.read.schema(
        f"{_MANIFEST_SCHEMA}, first_document long, first_token long"
    ).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document stored under ``path``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    configure_workers(spark)
    uri = str(Folder(spark, path))
    manifest = read_manifest(spark, uri)
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        lambda batches: _read_shards(batches, uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class ShardReader:
    """A random-access reader for one shard: ``shard[i]`` returns the token ids of document ``i``.

    Files on a mounted file system are memory-mapped, and others are read by byte range.
    """

    def __init__(self, folder: str, name: str, id_bytes: int):
        self._stem = f"{folder}/{name}"
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._tokens = _open_input(f"{self._stem}.bin")
        self.offsets = np.frombuffer(
            _open_input(f"{self._stem}.idx").read_buffer(), "<u8"
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, document: int) -> np.ndarray:
        document = range(len(self))[document]
        return self.tokens(int(self.offsets[document]), int(self.offsets[document + 1]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, which may span multiple documents."""
        self._tokens.seek(start * self._dtype.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer((end - start) * self._dtype.itemsize), self._dtype
        )

    def doc_ids(self) -> Iterator[pa.Array]:
        """Iterate over the document ids, one array per stored record batch."""
        reader = pa.ipc.open_file(_open_input(f"{self._stem}.arrow"))
        return (reader.get_batch(i)["doc_id"] for i in range(reader.num_record_batches))


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a pyarrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(
        uri.replace("s3a://", "s3://", 1).replace("%", "%25").replace(" ", "%20")
    )


def _open_input(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(uri)
    return filesystem.open_input_file(path)


def _open_output(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(uri)
    return filesystem.open_output_stream(path)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary)
    partition_id = TaskContext.get().partitionId()
    # Use a unique name per task attempt so a retry never writes to the files of an attempt that is still running.
    name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with (
        _open_output(f"{folder}/{name}.bin") as token_file,
        _open_output(f"{folder}/{name}.idx") as offset_file,
        _open_output(f"{folder}/{name}.arrow") as doc_id_file,
        pa.ipc.new_file(doc_id_file, _DOC_ID_SCHEMA) as doc_id_writer,
    ):
        for block in iter_row_blocks(batches, ENCODE_BYTES):
            ids, doc_offsets = encoder.encode(block["text"], end_id)
            token_file.write(ids)
            offset_file.write((n_tokens + doc_offsets[:-1]).astype("<u8"))
            doc_id_writer.write(pa.record_batch([block["doc_id"]], _DOC_ID_SCHEMA))
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
        offset_file.write(n_tokens.to_bytes(8, "little"))
    yield pa.record_batch(
        {
            "shard": pa.array([partition_id], pa.int32()),
            "name": [name],
            "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = ShardReader(folder, entry["name"], entry["id_bytes"])
        doc_index = 0
        for doc_ids in shard.doc_ids():
            offsets = shard.offsets[doc_index : doc_index + len(doc_ids) + 1].astype(
                np.int64
            )
            ids = shard.tokens(int(offsets[0]), int(offsets[-1]))
            doc_index += len(doc_ids)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids.astype("<u4"), offsets - offsets[0]),
                }
            )
