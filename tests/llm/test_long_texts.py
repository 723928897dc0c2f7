"""Check that a synthetic text larger than any chunk or batch is processed without truncation."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swellhouse.llm import queries
from swellhouse.llm.arrays import CHUNK_BYTES
from tests.llm.corpora import random_text

PASSAGE = f" {random_text(1, 1000)}\n"
WORDS = 1000
REPEATS = CHUNK_BYTES // len(PASSAGE) + 1


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a function that collects a query's sorted rows for the passage alone and repeated past the chunk size."""
    data_dir = tmp_path_factory.mktemp("long")
    table = pa.table(
        {
            "doc_id": [1, 2],
            "text": [PASSAGE, PASSAGE * REPEATS],
            "source": ["web", "web"],
        }
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return lambda query: sorted(query(spark, str(data_dir)).collect())


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.token_counts, "n_tokens"),
        (queries.source_mix, "size"),
        (queries.substring_dedup, "n_removed"),
    ],
)
def test_counts_scale_linearly_with_repeats(rows_of, query, column):
    short_row, long_row = rows_of(query)
    assert long_row[column] == REPEATS * short_row[column] >= REPEATS * WORDS


def test_long_text_is_not_truncated(rows_of):
    assert rows_of(queries.lattice_scores)[1].n_tokens == REPEATS * WORDS + 1
    assert rows_of(queries.line_dedup)[1].n_lines == REPEATS + 1
    assert (
        rows_of(queries.bpe_round_trip)[1].decoded_sha256
        == sha256((PASSAGE * REPEATS).encode()).hexdigest()
    )
