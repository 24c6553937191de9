"""Detect benchmark contamination using size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so this module uses
containment: the fraction of the item's word shingles that also occur in the document.

Items are partitioned by size in powers of two and sketched by their smallest shingle hashes.
The sketch length is derived from the partition's upper size bound so that a contained item
always matches part of its sketch. Documents are partitioned by which item partitions they are
large enough to contain. A document's signature consists of its hashes up to the maximum sketch
value of those partitions. Pairs with enough signature and sketch matches are then verified
against the actual shingles, so there are no false negatives or false positives. The search
uses only DataFrame operations.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.documents import threshold_to_fraction, keyed, unnest_rows
from beatledger.llm.scratch import CheckpointStore
from beatledger.operators.joins import lookup_side

# Extra sketch values beyond those that guarantee one match; each adds one required match.
_MIN_SKETCH_MATCHES = 2
_MIN_HASH_VALUE = -(2**63)


def _tokenize(text_col: str) -> Column:
    """Extract lowercase alphanumeric words so that matching ignores case and punctuation."""
    lowercased = F.lower(F.coalesce(text_col, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}\p{M}]+"), 0).alias(
        "words"
    )


def _shingle_starts(width: int) -> Column:
    """Return the start index of each shingle in ``words``, or null if there are too few words."""
    last_start = F.size("words") - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _shingle_words(start: Column, width: int) -> list[Column]:
    return [F.col("words")[start + offset] for offset in range(width)]


def _shingles(width: int) -> Column:
    shingles = F.transform(
        _shingle_starts(width), lambda i: F.concat_ws(" ", *_shingle_words(i, width))
    )
    return F.array_distinct(shingles)


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    tolerance = 1 - threshold
    return F.floor(
        size.cast("long") * tolerance.numerator / tolerance.denominator
    ).cast("int")


def _build_item_sketches(
    benchmark: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the shingles, size partition, sketch and required match counts per distinct item."""
    key = F.struct("item_id", F.xxhash64("text").alias("hash")).alias("item")
    hashes = F.transform(
        _shingle_starts(width), lambda i: F.xxhash64(*_shingle_words(i, width))
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(key, _tokenize("text"))
        .where(F.size("words") >= width)
        .select("item", _shingles(width).alias("shingles"), hashes.alias("hashes"))
    )
    size = F.size("shingles")
    upper_bound = F.pow(2, F.ceil(F.log2(size))).cast("long")
    sketch_length = (
        _max_missing_shingles(upper_bound, threshold) + 1 + _MIN_SKETCH_MATCHES
    )
    sketch = F.slice(F.sort_array(F.array_distinct("hashes")), 1, sketch_length)
    max_missing = _max_missing_shingles(size, threshold)
    return items.select(
        "item",
        "shingles",
        "hashes",
        upper_bound.alias("partition"),
        sketch.alias("sketch"),
        (F.size(sketch) - max_missing).alias("min_agreeing"),
        (size - max_missing).alias("min_shared"),
    )


def _build_signatures(keyed_docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return ``key, hash`` for each document's shingle hashes up to its size partition's cutoff."""
    partitions = items.groupBy("partition").agg(
        F.min("min_shared").alias("min_shared"),
        F.max(F.array_max("sketch")).alias("ceiling"),
    )
    n_shingles = F.size("words") - width + 1
    cutoffs = [
        F.when(n_shingles >= p.min_shared, p.ceiling) for p in partitions.collect()
    ]
    max_hash = F.coalesce(
        F.array_max(F.array(*cutoffs).cast("array<long>")), F.lit(_MIN_HASH_VALUE)
    )
    return (
        keyed_docs.select("key", _tokenize("row.text"))
        .withColumn("ceiling", max_hash)
        .withColumn("start", F.explode(_shingle_starts(width)))
        .withColumn("hash", F.xxhash64(*_shingle_words(F.col("start"), width)))
        .where("hash <= ceiling")
        .select("key", "hash")
    )


def _find_candidate_pairs(
    keyed_docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Return the ``key, item`` pairs whose signature and sketch share enough hashes."""
    index = lookup_side(
        items.select("item", "min_agreeing", F.explode("sketch").alias("hash"))
    )
    return (
        _build_signatures(keyed_docs, items, width)
        .join(index, "hash")
        .groupBy("key", "item", "min_agreeing")
        .agg(F.count_distinct("hash").alias("agreeing"))
        .where("agreeing >= min_agreeing")
        .select("key", "item")
    )


def _find_matching_shingles(
    keyed_docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Return ``key, doc_id, shingle`` for distinct document shingles matching an item's hash."""
    item_hashes = lookup_side(
        items.select(F.explode("hashes").alias("hash")).distinct()
    )
    words = _shingle_words(F.col("start"), width)
    return (
        keyed_docs.select("key", "row.doc_id", _tokenize("row.text"))
        .withColumn("start", F.explode(_shingle_starts(width)))
        .withColumns({"hash": F.xxhash64(*words), "shingle": F.concat_ws(" ", *words)})
        .join(item_hashes, "hash")
        .select("key", "doc_id", "shingle")
        .dropDuplicates(["key", "shingle"])
    )


def _find_verified_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the document-item pairs whose exact containment meets ``threshold``.

    Pairs are verified with a join on shingles, so the cost per pair depends only on the item's
    size. A document that contains an entire benchmark is not rescanned for every item.
    """
    checkpoints = CheckpointStore(keyed_docs.sparkSession)
    items = checkpoints.store(
        _build_item_sketches(benchmark, width, threshold_to_fraction(threshold))
    )
    candidates = checkpoints.store(_find_candidate_pairs(keyed_docs, items, width))
    candidate_docs = keyed_docs.join(
        lookup_side(candidates.select("key").distinct()), "key", "semi"
    )
    pairs = candidates.join(
        lookup_side(items.select("item", "shingles", "min_shared")), "item"
    )
    return (
        pairs.withColumn("n_shingles", F.size("shingles").cast("long"))
        .withColumn("shingle", F.explode("shingles"))
        .join(
            _find_matching_shingles(candidate_docs, items, width).hint("merge"),
            ["key", "shingle"],
        )
        .groupBy("key", "doc_id", "item", "n_shingles", "min_shared")
        .agg(F.count("*").alias("n_shared"))
        .where("n_shared >= min_shared")
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find the benchmark items contained in each document.

    Returns ``doc_id, item_id, n_shingles, n_shared, containment``.

    ``benchmark`` has ``item_id`` and ``text``. A pair is reported if the full document contains
    at least a ``threshold`` fraction of the item's distinct ``width``-word shingles. Null texts
    and texts shorter than ``width`` words have no shingles and never match. Null ids are reported
    as null, and duplicate rows are reported once. Other columns are ignored, and empty input
    returns no rows.
    """
    leaks = _find_verified_leaks(keyed(documents), benchmark, width, threshold)
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return leaks.select("doc_id", "item.item_id", "n_shingles", "n_shared", containment)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``. Other rows, including duplicates, are unchanged."""
    keyed_docs = keyed(documents)
    contaminated_keys = _find_verified_leaks(
        keyed_docs, benchmark, width, threshold
    ).select("key")
    return unnest_rows(
        keyed_docs.join(lookup_side(contaminated_keys), "key", "left_anti")
    )
