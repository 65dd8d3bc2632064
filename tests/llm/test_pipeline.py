import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import make_arrow_table, rows, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        make_arrow_table(
            "item_id long, text string", [(1, generate_text(30, seed=50))]
        ),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
