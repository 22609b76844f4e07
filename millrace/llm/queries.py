"""Queries that run each operator over a full table in a corpus directory and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.llm import (
    chat,
    decontamination,
    embedding_dedup,
    jaccard,
    language,
    packing,
    quality,
    substring_dedup,
    warc,
)
from millrace.llm.extraction import extractor
from millrace.llm.tables import read_table

MIN_QUALITY_SCORE = 0.3


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Rows with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@command
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contaminated word counts and matched benchmark items per document.

    Items are matched on word 10-grams, or in full if they are shorter.
    """
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


@command
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of rows marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


@command
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back through the index, and report each payload's size and digest."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), storage.create_work_folder(spark, "warc")
    )
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = storage.stage(
        warc.read_records(index).withColumns(payload_metrics).drop("payload", "url")
    )
    return warc.resolve_revisits(records, list(payload_metrics)).select(
        "page_id", *payload_metrics, "record_type", "refers_to"
    )


@command
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The 20% of rows marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(5, 0)
    )
    features = storage.stage(
        quality.with_statistics(docs).select("doc_id", "held_out", "statistics")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
    )
    model = quality.fit_quality_model(
        features.where(~F.col("held_out")).join(labels, "doc_id")
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return quality.score_quality(features, model).select(
        "doc_id", "held_out", "score", predicted
    )


@command
def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, stripping navigation, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extractor.extract_main_text(pages, extractor.default_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


@command
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and report each chunk's position and token ID checksum."""
    chunks = packing.tokenize_into_chunks(read_table(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


@command
def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches and cluster within its label, at a cosine similarity threshold of 0.93."""
    return embedding_dedup.cosine_classes(read_table(spark, data_dir, "embeddings"))


@command
def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that duplicate earlier text, returning the cleaned text and the removed spans."""
    deduplicated = substring_dedup.find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", F.col("clean_text").alias("text"), "n_removed_words", "removed"
    )


@command
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard.jaccard_classes(
        read_table(spark, data_dir, "documents"), ngram=4, threshold=0.85
    )


@command
def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with the span of text to train on."""
    return chat.expand_prefixes(read_table(spark, data_dir, "conversations")).where(
        "trainable"
    )
