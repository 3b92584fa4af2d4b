"""Pipeline that turns raw documents into shuffled training shards. Part of ``turnout.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from turnout.llm import recipe, tables
from turnout.llm.decontamination import drop_contaminated
from turnout.llm.near_duplicates import drop_near_duplicates
from turnout.llm.sharding import shuffle_into_shards
from turnout.llm.toxicity import drop_toxic
from turnout.session import resolve_output_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        recipe.repartition_for_python(docs), recipe.build_toxicity_model(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        recipe.repartition_for_python(docs), threshold=0.8, shingle_words=5
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    benchmark = tables.read_benchmark(spark, sf_dir)
    return drop_contaminated(
        recipe.repartition_for_python(docs), benchmark, window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return recipe.build_source_mix(docs).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents into equal-sized shards, adding ``shard`` and ``slot`` columns."""
    return shuffle_into_shards(docs, recipe.NUM_SHARDS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name."""
    output_dir = resolve_output_folder(spark, output)
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
