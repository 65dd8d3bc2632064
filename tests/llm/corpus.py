"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus some that require escaping.
CONFLICTING_COLUMNS = (
    *(
        "words",
        "windows",
        "classes",
        "nearest",
        "doc_key",
        "text_key",
        "id_key",
        "row_key",
        "digest",
        "node",
    ),
    *(
        "count",
        "candidates",
        "queries",
        "anchors",
        "cut",
        "best",
        "scored",
        "label",
        "number",
        "is_first",
    ),
    *("_computed", "_salt", "_origin", "_carried_0", "odd.name", "odd`name"),
)


def generate_text(
    n_words: int, seed: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate text of synthetic words, about a third of them short and frequent, with occasional line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def make_word() -> str:
        return (
            rng.choice(syllable_pool)
            if rng.random() < 0.33
            else "".join(rng.choices(syllable_pool, k=4))
        )

    return "".join(
        make_word() + rng.choices([" ", ", ", ". ", ".\n"], [50, 3, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (
        6,
        "É é\xa0no-break\u3000wide\u2028line 😀 İß\x00nul\x1f <|endoftext|> it's  two\n\nlines. ",
    ),
    *[(7, generate_text(70, seed=1))] * 2,
    (8, generate_text(70, seed=1)),
    (9, generate_text(60, seed=2)),
    (9, generate_text(60, seed=3)),
    (None, generate_text(60, seed=2)),
    (None, generate_text(60, seed=4)),
    (None, None),
    (-(2**63), generate_text(55, seed=5)),
    (2**63 - 1, generate_text(55, seed=5)),
    (10, "again " * 3000),
    (11, "again " * 60),
    (12, "x" * 20_000),
    (13, generate_text(160_000, seed=6)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_cols: str
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with ``CONFLICTING_COLUMNS`` and ``extra_cols`` added."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.select(
        "*",
        *(lit("carried").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the conflicting columns from ``make_documents_df`` are unchanged and column names are unique."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS]
    assert set(result.select(quoted_cols).first()) == {"carried"}


def read_input_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
