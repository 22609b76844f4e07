"""Shuffles must be deterministic, so that partial recomputation after executor loss produces the same rows."""

import re

import pytest

from millrace import storage
from millrace.llm.embedding_dedup import cosine_classes
from millrace.llm.jaccard import jaccard_classes
from millrace.llm.substring_dedup import find_repeats
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support.builders import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
ORDER_DEPENDENT_PATTERN = re.compile(
    r"monotonically_increasing_id|(?<!sort_array\()collect_list"
)


@pytest.mark.parametrize(
    "operator, schema",
    [
        (jaccard_classes, DOCUMENT_SCHEMA),
        (find_repeats, DOCUMENT_SCHEMA),
        (cosine_classes, VECTOR_SCHEMA),
    ],
)
def test_shuffle_inputs_have_no_order_dependent_expressions(
    spark, monkeypatch, capsys, operator, schema
):
    def capture_plan(df, rows):
        df.explain("cost")
        plans.append(capsys.readouterr().out.partition("== Physical Plan ==")[0])
        return df

    plans = []
    monkeypatch.setattr(storage, "gathered", capture_plan)
    operator(
        make_df(
            spark,
            [(1, "one two") if schema == DOCUMENT_SCHEMA else (1, [1.0], 1)],
            schema,
        )
    )
    assert plans and not any(map(ORDER_DEPENDENT_PATTERN.search, plans))
