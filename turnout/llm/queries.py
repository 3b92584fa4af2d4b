"""Queries that apply the text operators to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import recipe, tables, toxicity, warc
from turnout.llm.boilerplate import drop_boilerplate
from turnout.llm.columns import select_id_and_text
from turnout.llm.decontamination import measure_contamination
from turnout.llm.language_model import train_language_model
from turnout.llm.near_duplicates import near_duplicate_groups
from turnout.llm.pages import extract_host, extract_visible_text
from turnout.llm.positional_index import build_index
from turnout.llm.sharding import shuffle_into_shards
from turnout.llm.token_files import write_tokens
from turnout.llm.tokenizing import read_tokenizer
from turnout.session import resolve_output_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.repartition_for_python(tables.documents(spark, data_dir))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page text, dropping lines found on over 0.5% and at least three of a host's pages.

    The ratio is low because large sites rotate many menus, ads and footers, each on few pages.
    A line shared by only two pages is kept, since they may be copies of the same article.
    """
    pages = recipe.repartition_for_python(tables.read_pages(spark, data_dir)).select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(pages, ratio=0.005, min_pages=3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(_documents(spark, data_dir), threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document when mixing sources to their target weights."""
    return recipe.build_source_mix(tables.documents(spark, data_dir)).report()


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 80% of the corpus."""
    documents = _documents(spark, data_dir)
    is_held_out = recipe.held_out(5)
    scores = train_language_model(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def build_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset and checksum."""
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    documents = tables.documents(spark, data_dir)
    stored = write_tokens(
        documents, resolve_output_folder(spark, output), tokenizer, end_id=0
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back, verify and list every record."""
    pages = recipe.repartition_for_python(tables.read_pages(spark, data_dir))
    records = warc.read_archives(
        warc.write_archives(pages, resolve_output_folder(spark, output))
    )
    return warc.build_inventory(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by uniform shuffling, with equal rows per shard."""
    documents = select_id_and_text(tables.documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = shuffle_into_shards(documents, recipe.NUM_SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the corpus and measure each document's exact and near overlap with benchmark text."""
    index = build_index(
        _documents(spark, data_dir), resolve_output_folder(spark, output)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, tables.read_benchmark(spark, data_dir), slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    model = recipe.build_toxicity_model(spark, data_dir)
    scored = _documents(spark, data_dir).select(
        "doc_id",
        recipe.held_out(recipe.TOXICITY_FOLDS).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )
