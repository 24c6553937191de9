"""Index and one-hot encode beats to build model-agnostic feature vectors.

The index is a lookup table applied with a join, so there is no limit on beat cardinality.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.operators.joins import lookup_side
from beatledger.operators.ranking import order_by_count_desc, count_by, with_row_number
from beatledger.operators.weekly import SERIES_KEYS

CLASSES = (0, 1)


def filter_by_class(df: DataFrame, violent: int) -> DataFrame:
    """Return the rows in the given ``violent`` class."""
    return df.where(F.col("violent") == violent)


def build_beat_index(train_df: DataFrame) -> DataFrame:
    """Return ``violent, beat, beat_index``, indexed from 0 per class by descending row count."""
    ranked_df = with_row_number(
        count_by(train_df, *SERIES_KEYS),
        order_by_count_desc("beat"),
        within=["violent"],
    )
    return ranked_df.select(
        *SERIES_KEYS, (F.col("position") - 1).cast("int").alias("beat_index")
    )


def with_feature_vector(
    df: DataFrame, index_df: DataFrame, numbers: Sequence[str]
) -> DataFrame:
    """Add a ``features`` vector: the one-hot encoded beat followed by the ``numbers`` columns.

    A class with K indexed beats uses K + 1 one-hot slots; unseen beats share the last slot.
    """
    index_df = lookup_side(index_df)
    joined_df = df.join(index_df, list(SERIES_KEYS), "left")
    n_beats_by_class = dict(count_by(index_df, "violent").collect())
    encoder = OneHotEncoder(
        inputCol="beat_index", outputCol="beat_vector", dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=["beat_vector", *numbers], outputCol="features"
    )

    def encode_class(violent: int) -> DataFrame:
        unseen_index = n_beats_by_class.get(violent, 0)
        class_df = (
            filter_by_class(joined_df, violent)
            .fillna({"beat_index": unseen_index})
            .withMetadata(
                "beat_index",
                {"ml_attr": {"type": "nominal", "num_vals": unseen_index + 1}},
            )
        )
        encoded_df = assembler.transform(encoder.fit(class_df).transform(class_df))
        return encoded_df.select(
            *df.columns, F.col("features").alias("features", metadata={})
        )

    return reduce(DataFrame.unionByName, map(encode_class, CLASSES))


def explode_nonzero_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``keys, slot, value, vector_size`` row for each non-zero element of ``features``."""
    vector = F.unwrap_udt("features")

    def if_sparse(sparse: Column, dense: Column) -> Column:
        return F.when(vector["indices"].isNotNull(), sparse).otherwise(dense)

    exploded_df = df.select("*", F.posexplode(vector["values"]).alias("entry", "value"))
    return exploded_df.where(F.col("value") != 0).select(
        *keys,
        if_sparse(F.get(vector["indices"], "entry"), F.col("entry")).alias("slot"),
        "value",
        if_sparse(vector["size"], F.size(vector["values"])).alias("vector_size"),
    )
