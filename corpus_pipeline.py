"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from cupel.llm.contamination import PositionalIndex, find_contamination
from cupel.llm.divergence import fit_profiles, evaluate_quality
from cupel.llm.encoding import Vocabulary
from cupel.llm.frames import annotate, materialize, workspace
from cupel.llm.jobs import WORD_TOKENIZER, read_documents, read_table
from cupel.llm.minhash import MinHashConfig
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.packing import pack_documents
from cupel.llm.secret_scan import redact_secrets
from cupel.session import configure
from cupel.storage.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    configure(spark)
    profiles = fit_profiles(docs)
    return annotate(
        docs,
        lambda df: evaluate_quality(df, profiles).filter("kept").select(df.columns),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, clustering documents at 80% similarity of their five-word shingles.

    Each cluster keeps the row with the smallest id, nulls last. Null and empty texts never match and are kept.
    """
    configure(spark)
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap passages in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        # The index is queried only once, on executors that also host the other stages' Python workers.
        with workspace(spark) as work_dir:
            index = PositionalIndex.build(df, str(work_dir / "index"), sort=False)
            return (
                find_contamination(df, benchmark_df, index)
                .filter("NOT contaminated")
                .select(df.columns)
            )

    return annotate(docs, decontaminate)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` for the affected documents. No rows are dropped."""
    configure(spark)

    def redact(df: DataFrame) -> DataFrame:
        field = df.schema[docs.columns.index("n_chars")]
        length = when(
            size("secrets") > 0, F.length("text").cast(field.dataType)
        ).otherwise(col(field.name))
        return redact_secrets(df).withColumn(field.name, length).select(df.columns)

    return annotate(docs, redact)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per chunk with its ids.

    Null text is treated as empty.
    """
    configure(spark)
    return pack_documents(docs, Vocabulary.load(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage and deleting the previous one."""
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        docs = materialize(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            previous_dir.delete()
        previous_dir = output_dir
    return docs
