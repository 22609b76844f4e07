"""Query tests on the sample corpus with edge cases, using reference SQL where possible and held-out data otherwise."""

import html
import re
import runpy
import sys

import pytest
from pyspark.sql import functions as F

from millrace import cli
from millrace.llm import queries
from millrace.llm.sql import load_sql
from millrace.llm.tables import read_table
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.similar_embeddings,
        queries.similar_documents,
        queries.archived_pages,
    ],
)
def test_query_matches_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), load_sql(query.__name__), corpus_dir)


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    is_correct = F.when(F.col("held_out"), F.col("lang_pred") == F.col("lang")).cast(
        "int"
    )
    accuracy, num_undetermined = predictions.agg(
        F.avg(is_correct), F.count_if(F.col("lang_pred") == "und")
    ).first()
    assert accuracy > 0.98 and num_undetermined == 4


def test_quality_accuracy_on_held_out_documents(spark, corpus_dir):
    scored = queries.document_quality(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert (
        scored.where("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        > 0.95
    )


def test_main_texts_extracts_articles_from_sample_pages(spark, corpus_dir):
    pages = (
        queries.main_texts(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "pages"), "page_id")
        .collect()
    )
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html or "", re.DOTALL)
        blocks = re.split(
            "</?(?:p|h1|br)>",
            (article[1] if article else page.html or "").replace("<b>", ""),
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_query_runs_from_cli(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "",
            "chat-examples",
            "--data-dir",
            corpus_dir,
            "--save-to",
            f"{tmp_path}/chat",
        ],
    )
    runpy.run_module("millrace.llm", run_name="__main__")
    replies = read_table(spark, corpus_dir, "conversations").where("role = 'assistant'")
    assert spark.read.parquet(f"{tmp_path}/chat").count() == replies.count()
