"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the session, the previous stage's output and the data folder. Its result is
checkpointed as Parquet in the cluster's shared folder and read back for the next stage.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm.contamination import drop_contaminated
from beatledger.llm.jaccard import drop_near_duplicates
from beatledger.llm.jobs import read_table
from beatledger.llm.mixing import mix_sources
from beatledger.llm.quality import drop_low_quality, fit_quality_model
from beatledger.llm.repeats import remove_repeats
from beatledger.llm.scratch import CheckpointStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null and empty texts are dropped. Without usable labels, all other rows are kept.
    Rows are not deduplicated.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Null IDs sort last,
    duplicate rows are kept once, and texts that are null or have no words are not clustered.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and recompute ``n_chars``.

    Documents left empty are dropped, including long duplicate rows. Null texts are kept.
    """
    return remove_repeats(docs, length=200).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a ``benchmark`` item's five-word shingles.

    All other rows are kept, including null texts, empty texts and duplicates.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, returning one row per sampled document copy.

    Texts without words are dropped, null is treated as its own source, and duplicate rows
    count as separate documents.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_temperature),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the full ``documents`` table. Empty input produces empty output."""
    checkpoints = CheckpointStore(spark)
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoints.store(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            checkpoints.discard(previous_docs)
    return docs
