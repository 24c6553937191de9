"""Jobs that run each operator on the full tables in a data folder with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm.chat import format_conversations, text_parts
from beatledger.llm.contamination import find_leaks
from beatledger.llm.jaccard import assign_jaccard_components
from beatledger.llm.language import fit_language_model, identify_languages
from beatledger.llm.lengths import length_histogram
from beatledger.llm.mixing import mix_sources
from beatledger.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from beatledger.llm.repeats import find_repeats
from beatledger.llm.search import quantize, top_inner_products
from beatledger.llm.warc import index_archives, read_archives, write_archives
from beatledger.runtime import get_job_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text with loss masks and token counts."""
    turns = read_table(spark, folder, "conversations")
    return format_conversations(turns.withColumn("parts", text_parts()))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th id by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    components = assign_jaccard_components(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return the capture index.

    Creates two folders under ``output``: ``archives`` and ``quarantine``, which logs unreadable
    bytes.
    """
    output_dir = get_job_folder(spark, output, "archived_pages")
    write_archives(read_table(spark, folder, "pages"), f"{output_dir}/archives")
    captures, unreadable_ranges = index_archives(
        read_archives(spark, f"{output_dir}/archives")
    )
    unreadable_ranges.write.parquet(f"{output_dir}/quarantine")
    return captures


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized data mixture, limiting each source's share and repetition."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify document quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    accepted = (F.col("score") >= MIN_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", accepted.alias("predicted")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 200-byte substrings."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return find_repeats(read_table(spark, folder, "documents"), length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of document token lengths and the retention at each length limit."""
    return length_histogram(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    documents = read_table(spark, folder, "documents")
    return find_leaks(documents, read_table(spark, folder, "benchmark"))


JOBS = {
    job.__name__: job
    for job in (
        document_quality,
        near_duplicate_classes,
        repeated_bytes,
        benchmark_leaks,
        source_mixture,
        document_languages,
        token_lengths,
        formatted_conversations,
        archived_pages,
        nearest_embeddings,
    )
}
