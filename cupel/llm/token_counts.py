"""Count tokens, caching the results by text and tokenizer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from cupel.llm.arrays import iter_row_blocks
from cupel.llm.encoding import ENCODE_BYTES, Vocabulary, encoder_for
from cupel.llm.frames import (
    join_materialized,
    select_id_and_text,
    configure_workers,
    materialize,
    text_or_empty,
    workspace,
)
from cupel.operators.joins import salted_join
from cupel.storage.folders import Folder


class CountCache:
    """An append-only cache of token counts for one tokenizer, stored in ``<path>/tokenizer=<digest>``.

    The digest covers the tokenizer file and library version, so multiple tokenizers can share a ``path``.
    """

    SCHEMA = "digest binary, n_tokens long"

    def __init__(self, spark: SparkSession, path: str, vocabulary: Vocabulary):
        self.spark, self.vocabulary = spark, vocabulary
        self.folder = str(
            (Folder(spark, path) / f"tokenizer={vocabulary.digest()}").create()
        )

    def content_digest(self) -> Column:
        """Return the SHA-256 of ``text``, normalised only in ways that preserve its token count.

        Null is treated as empty. If the tokenizer ignores spacing, runs of ASCII whitespace collapse to one space.
        """
        text = text_or_empty()
        if encoder_for(self.vocabulary).ignores_spacing:
            text = regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
        return unhex(sha2(text, 256))

    def read(self) -> DataFrame:
        """Read all cached rows. Concurrent cache misses on the same text can leave duplicates with equal counts."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.folder)

    def add(self, texts: DataFrame) -> None:
        """Tokenize each row's ``text`` and append its count to the cache."""
        configure_workers(self.spark)
        vocabulary = self.vocabulary
        counts = texts.select(self.content_digest().alias("digest"), "text").mapInArrow(
            lambda batches: _count_batch_tokens(batches, vocabulary), self.SCHEMA
        )
        counts.distinct().write.mode("append").parquet(self.folder)


def count_tokens(docs: DataFrame, cache: CountCache) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row of ``docs``.

    Texts are hashed and joined to ``cache`` by digest. One document per missing digest is tokenized and
    its count cached, so a rerun needs no tokenization. Duplicate texts are never shuffled.

    Null or empty text has zero bytes and zero tokens. Duplicate rows and null ids are preserved.
    Other columns are dropped.
    """
    docs = select_id_and_text(docs).withColumn("row_key", xxhash64("doc_id", "text"))
    n_bytes = octet_length(text_or_empty()).cast("long")
    doc_digests = materialize(
        docs.select(
            "doc_id",
            "row_key",
            n_bytes.alias("n_bytes"),
            cache.content_digest().alias("digest"),
        )
    )
    with workspace(docs.sparkSession) as work_dir:
        distinct_digests = doc_digests.groupBy("digest").agg(
            F.min("row_key").alias("row_key")
        )
        # Avoid an anti join: the optimizer would push it below the aggregation, ahead of deduplication.
        cache_misses = distinct_digests.join(cache.read(), "digest", "left").filter(
            col("n_tokens").isNull()
        )
        missing_keys = materialize(cache_misses.select("row_key"), work_dir)
        if not missing_keys.isEmpty():
            cache.add(join_materialized(docs, missing_keys, "row_key", "left_semi"))
    return salted_join(doc_digests, cache.read().distinct(), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary)
    for block in iter_row_blocks(batches, ENCODE_BYTES):
        # Deduplicate by digest: rows with the same id and text share a row_key, so all match the same cache miss.
        block = block.take(pc.index_in(block["digest"].unique(), block["digest"]))
        _, doc_offsets = encoder.encode(block["text"])
        yield pa.record_batch(
            {"digest": block["digest"], "n_tokens": np.diff(doc_offsets)}
        )
