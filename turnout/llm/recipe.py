"""Defaults and helpers shared by the text queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import tables
from turnout.llm.batches import CHUNK_BYTES
from turnout.llm.mixing import MixPlan, cycled_weights, plan_mix
from turnout.llm.toxicity import ToxicityModel, train_toxicity
from turnout.session import ensure_min_partitions

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
NUM_SHARDS = 16
TOXICITY_FOLDS = 3

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def repartition_for_python(texts: DataFrame) -> DataFrame:
    """Repartition texts across all cores and limit Arrow batches to a few megabytes.

    Spark's default of 10,000 rows per batch suits narrow rows. An existing byte limit is preserved.
    """
    if texts.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        texts.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    return ensure_min_partitions(texts)


def held_out(num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the fold that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one fold for evaluation."""
    train_labels = tables.labels(spark, data_dir).filter(~held_out(TOXICITY_FOLDS))
    return train_toxicity(
        repartition_for_python(tables.documents(spark, data_dir)), train_labels
    )


def build_source_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of all sources using the default weights, budget and number of epochs."""
    return plan_mix(
        documents, cycled_weights(documents, SOURCE_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )
