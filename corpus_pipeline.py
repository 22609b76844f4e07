"""Five-stage pipeline from raw documents to packed training sequences; each stage consumes the previous one's output.

Each stage takes the SparkSession, the documents and the corpus directory. All but the last preserve the input columns.
Empty input produces empty output; see each operator for how it handles null ids, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm import decontamination, jaccard, language, packing, substring_dedup
from millrace.llm.tables import read_table


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labeled documents and drop texts that are mostly in unknown languages.

    Also drops null texts and texts with no letters. A missing or incorrect ``lang`` alone does not drop a document.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard.deduplicate_by_jaccard(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages that duplicate earlier text, and drop documents left empty as a result."""
    return _recompute_n_chars(substring_dedup.remove_repeats(docs))


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text that matches the benchmark table, and drop documents that are more than half contaminated."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed sequence of at most 1024 tokens."""
    return packing.pack_chunks(packing.tokenize_into_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("decontamination", cut_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = storage.stage(stage(spark, docs, sf_dir))
    return docs
