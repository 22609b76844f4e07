import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text

_LONG_PAGE = f"<article><h1>Twice</h1><p>{generate_text(1, 40)}</p></article>"
_STEP_VECTOR = [1.0] * 32 + [0.0] * 32

# All rows are synthetic test data.
EDGE_CASE_ROWS = {
    "documents": [
        (5001, None, None, None, None),
        (5002, "", "en", "odd", 0),
        (5003, " \n\t", None, "odd", 3),
        (5004, "12 34 ...", "de", None, 9),
        (5005, "Lone", "en", "odd", 4),
        (5006, "LONE\n", "en", "odd", 5),
        (5007, "Que: dos — «palabras», two-words and TWO words!", "es", "odd", 47),
    ],
    "labels": [
        (5001, 0, 0),
        (5002, None, None),
        (None, 1, 0),
        (5005, 1, 0),
        (5005, 1, 0),
        (9999, 1, 0),
    ],
    "benchmark": [
        (900, None),
        (901, "?!"),
        (902, "Two words."),
        (1000, "two words"),
        (903, "lone"),
    ],
    "pages": [
        (5001, None, None),
        (5002, "", ""),
        (5004, "http://example.org/a b\r\nc", _LONG_PAGE),
        (5003, "http://example.org/ü", _LONG_PAGE),
        (5005, "http://example.org/short", "<p>short</p>"),
        (5006, "http://example.org/short", "<p>short</p>"),
    ],
    "conversations": [
        (5001, 0, "user", None),
        (5001, None, None, "lost"),
        (5002, 0, "assistant", ""),
    ],
    "embeddings": [
        (5001, None, 1),
        (5002, [0.0] * 64, 1),
        (5003, [0.0] * 64, 1),
        (5004, [math.nan, *_STEP_VECTOR[1:]], 1),
        (5005, [None, *_STEP_VECTOR[1:]], 1),
        (5006, _STEP_VECTOR, None),
        (5007, _STEP_VECTOR, None),
        (5008, _STEP_VECTOR, 1),
        (5009, _STEP_VECTOR, 1),
        (5010, [*_STEP_VECTOR[:-1], 1.0], 1),
        (5011, _STEP_VECTOR, 2),
    ],
}


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample corpus plus handwritten edge-case rows."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row)) for row in rows], sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
