"""List the text files in a folder and read their data lines, including files that Spark treats as hidden.

Listing and reading run on the executors, with small files batched and large files split. File names pass
through the driver only for compressed files and for file systems that Arrow cannot open.
"""

import math
import os
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import cache, partial, reduce
from io import BufferedReader
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    url_decode,
)

from cupel.operators.joins import exclude_existing
from cupel.storage.folders import Folder, literal_pattern
from cupel.storage.scratch import materialize

# Size of a file split, which is also the approximate input size per task.
RANGE_BYTES = 16 * 2**20

# Approximate size of the line-aligned blocks that are passed to Spark and stored.
BLOCK_BYTES = 16 * 2**10

# Estimated cost of opening a file, expressed as bytes read.
FILE_OPEN_COST_BYTES = 2 * 2**10

# Maximum number of subfolders a task recurses into. The rest are redistributed across tasks.
FOLDERS_PER_TASK = 64

# A task stops recursing after this many files. In a larger folder, the remaining files are redistributed by name.
FILES_PER_TASK = 5_000

# File extensions that Spark's reader recognizes as compressed.
_COMPRESSED = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_CHECKSUM = re.compile(r"\..*\.crc")
_BATCH_ROWS, _BATCH_BYTES = 10_000, 2**20
_FILES, _BLOCKS = (
    "file string, modified_ms long, size long",
    "file string, block string",
)
_FILE_STRUCT = pa.struct(
    {"file": pa.string(), "modified_ms": pa.int64(), "size": pa.int64()}
)
_Entry = tuple[str, int | None, int | None]


def list_files(
    folder: Folder, suffix: str = "", scratch: Folder | None = None
) -> DataFrame:
    """Recursively list files ending in ``suffix`` and return a snapshot of ``(file, modified_ms, size)``."""
    spark, levels = folder.spark, []
    if not _is_arrow_readable(folder):
        return spark.createDataFrame(
            pa.Table.from_struct_array(
                pa.array(map(tuple, folder.files(suffix)), _FILE_STRUCT)
            )
        )
    paths_df = spark.range(0, 1, 1, 1).select(
        lit(str(folder).removesuffix("/") + "/").alias("file")
    )
    while True:
        levels.append(
            materialize(
                paths_df.mapInArrow(partial(_list_folders, suffix), _FILES), scratch
            )
        )
        pending_df = levels[-1].filter(col("size").isNull()).select("file")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, levels).filter(col("size").isNotNull())
        paths_df = pending_df.repartition(spark.sparkContext.defaultParallelism)


def read_data_lines(
    folder: Folder, files_df: DataFrame, scratch: Folder | None = None
) -> DataFrame:
    """Return ``(file, line)`` for the given files in ``folder``, skipping each file's header and empty lines.

    Lines end in LF or CRLF. Files are read once and materialized in ``scratch``, so validation and loading see
    the same data even if a file is overwritten in between.
    """
    # Spark's file sources skip names that start with an underscore or a dot.
    is_hidden = col("file").rlike(r"/[_.][^/]*\z")
    needs_spark = ~is_hidden & (
        col("file").rlike(_COMPRESSED) | lit(not _is_arrow_readable(folder))
    )
    read_costs = dict(
        files_df.groupBy(needs_spark)
        .agg(F.sum(col("size") + FILE_OPEN_COST_BYTES))
        .collect()
    )

    offsets = explode(sequence(lit(0), col("size") - 1, lit(RANGE_BYTES))).alias(
        "start"
    )
    splits = files_df.filter(~needs_spark & (col("size") > 0)).select("file", offsets)
    num_tasks = max(
        math.ceil(read_costs.get(False, 0) / RANGE_BYTES),
        folder.spark.sparkContext.defaultParallelism,
    )
    blocks = materialize(
        splits.repartition(num_tasks).mapInArrow(
            partial(_read_ranges, RANGE_BYTES), _BLOCKS
        ),
        scratch,
    )
    lines_df = blocks.select("file", explode(F.split("block", "\n")).alias("line"))
    if True in read_costs:
        paths = [
            row.file for row in files_df.filter(needs_spark).select("file").collect()
        ]
        lines_df = lines_df.union(_read_with_spark(folder.spark, paths, scratch))
    return lines_df.filter(col("line") != "")


def _read_with_spark(
    spark: SparkSession, paths: Sequence[str], scratch: Folder | None
) -> DataFrame:
    lines_df = spark.read.text(
        list(map(literal_pattern, paths)), lineSep="\n", recursiveFileLookup=True
    ).select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id()), scratch
    )
    headers_df = (
        lines_df.filter("in_first_split")
        .groupBy("file")
        .agg(F.min("position").alias("position"))
    )
    return exclude_existing(
        lines_df, materialize(headers_df.drop("file"), scratch), "position"
    ).select("file", "line")


def _is_arrow_readable(folder: Folder) -> bool:
    try:
        filesystem, path = _FileSystemResolver()(str(folder))
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


class _FileSystemResolver:
    """Resolves a URI to an Arrow file system and path, caching one connection per file system."""

    def __init__(self):
        self._connect = cache(
            lambda base_uri: fs.FileSystem.from_uri(quote(f"{base_uri}/", safe=":/@"))
        )

    def __call__(self, uri: str) -> tuple[fs.FileSystem, str]:
        base_uri, path = re.fullmatch(
            r"([^:]+:(?://[^/]*)?)/?(.*)", re.sub("^s3a:", "s3:", uri), re.DOTALL
        ).groups()
        filesystem, root = self._connect(base_uri)
        return filesystem, f"{root.rstrip('/')}/{path}"


def _list_folders(
    suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files at or under each path. Paths deferred to other tasks have a null size; folders end in a slash."""
    resolve, folder_count, file_count = _FileSystemResolver(), 0, 0

    def stat_file(uri: str, info: fs.FileInfo | None = None) -> Iterator[_Entry]:
        if info is None:
            filesystem, path = resolve(uri)
            info = filesystem.get_file_info(path)
        if info.is_file:
            yield uri, info.mtime_ns // 10**6, info.size

    def walk(folder: str) -> Iterator[_Entry]:
        nonlocal folder_count, file_count
        for index, (name, is_folder, info) in enumerate(
            _iter_children(*resolve(folder))
        ):
            uri = folder + name
            if is_folder:
                folder_count += 1
                within_limits = (
                    folder_count <= FOLDERS_PER_TASK and file_count < FILES_PER_TASK
                )
                yield from (
                    walk(f"{uri}/") if within_limits else [(f"{uri}/", None, None)]
                )
            # Skip the checksum files that Hadoop writes alongside local files.
            elif uri.endswith(suffix) and not _CHECKSUM.fullmatch(name):
                file_count += 1
                yield from (
                    stat_file(uri, info)
                    if info is not None or index < FILES_PER_TASK
                    else [(uri, None, None)]
                )

    paths = (uri for batch in batches for uri in batch["file"].to_pylist())
    entries = (
        entry
        for uri in paths
        for entry in (walk(uri) if uri.endswith("/") else stat_file(uri))
    )
    for chunk in batched(entries, _BATCH_ROWS):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _FILE_STRUCT))


def _iter_children(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[str, bool, fs.FileInfo | None]]:
    """Yield ``(name, is_folder, info)`` for each folder entry, with ``info`` set only if the listing includes it.

    On a mounted file system, metadata costs one stat call per file, so only the names are read.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            path
        ) as entries:
            yield from ((entry.name, _is_folder(entry), None) for entry in entries)
    else:
        for info in filesystem.get_file_info(
            fs.FileSelector(path.removesuffix("/") or "/", allow_not_found=True)
        ):
            yield info.base_name, info.type == fs.FileType.Directory, info


def _is_folder(entry: os.DirEntry) -> bool:
    """Return whether the entry is a folder, following symlinks. Broken or circular symlinks return False."""
    return os.path.isdir(entry.path) if entry.is_symlink() else entry.is_dir()


def _read_ranges(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each byte range as LF-delimited blocks, skipping file headers."""
    resolve = _FileSystemResolver()
    files = []
    blocks = []
    buffered_bytes = 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = resolve(split["file"])
        with BufferedReader(filesystem.open_input_file(path)) as file:
            # Skip the header, or the remainder of a line that belongs to the previous split.
            offset, end = (
                file.seek(max(split["start"] - 1, 0)) + len(file.readline()),
                split["start"] + length,
            )
            while offset < end and (block := file.read(min(BLOCK_BYTES, end - offset))):
                if not block.endswith(b"\n"):
                    block += file.readline()
                files.append(split["file"])
                blocks.append(
                    block.replace(b"\r\n", b"\n")
                    .removesuffix(b"\r")
                    .decode(errors="replace")
                )
                offset, buffered_bytes = offset + len(block), buffered_bytes + len(
                    block
                )
                if buffered_bytes >= _BATCH_BYTES or len(blocks) >= _BATCH_ROWS:
                    yield pa.record_batch({"file": files, "block": blocks})
                    files, blocks, buffered_bytes = [], [], 0
    if blocks:
        yield pa.record_batch({"file": files, "block": blocks})


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
