"""Test the corpus pipeline end to end, with documents injected to exercise each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_DOCUMENTS, random_text, read_table_rows


def make_data_dir(target_dir, source_dir, documents: pa.Table) -> str:
    for table in ("labels", "benchmark"):
        (target_dir / f"{table}.parquet").symlink_to(f"{source_dir}/{table}.parquet")
    pq.write_table(documents, target_dir / "documents.parquet")
    return str(target_dir)


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    corpus = pq.read_table(f"{medium_dir}/documents.parquet")
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    # Corrupted documents may still be labelled toxic even when no insults remain in the text.
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic", "quality")
    toxic_ids = [
        doc_id for doc_id, is_toxic, is_intact in labels if is_toxic and is_intact
    ]
    clean_text, (benchmark_text,) = (
        random_text(1, 300),
        read_table_rows(medium_dir, "benchmark", "text")[0],
    )
    injected_docs = [
        (-1, max((texts[doc_id] for doc_id in toxic_ids), key=len)),
        (-5, clean_text),
        (-4, clean_text),
        (-3, f"{clean_text} and a little more"),
        (-2, f"{random_text(2, 3000)} {benchmark_text}"),
        *(
            (doc_id and doc_id % 1000 + 10**6, text)
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs]
    input_table = pa.concat_tables([corpus, pa.Table.from_pylist(rows, corpus.schema)])
    output_dir = str(tmp_path / "output")
    shards_df = corpus_pipeline.run_pipeline(
        spark, make_data_dir(tmp_path, medium_dir, input_table), output_dir
    )

    id_counts_by_stage = [Counter(input_table["doc_id"].to_pylist())]
    for name, _ in corpus_pipeline.STAGES:
        result = spark.read.parquet(f"{output_dir}/{name}")
        assert result.drop("shard", "slot").columns == corpus.column_names
        id_counts_by_stage.append(
            Counter(row.doc_id for row in result.select("doc_id").collect())
        )
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert raw > non_toxic > deduplicated > decontaminated
    assert {doc_id for doc_id in raw - non_toxic if doc_id not in texts} == {-1}
    assert {doc_id for doc_id in non_toxic - deduplicated if doc_id not in texts} == {
        -4,
        -3,
        10**6 + 9,
    }
    assert {
        doc_id for doc_id in deduplicated - decontaminated if doc_id not in texts
    } == {-2}
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    shard_sizes = dict(shards_df.groupBy("shard").count().collect())
    assert (
        set(shard_sizes) == set(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_empty_corpus_produces_no_shards(spark, small_dir, tmp_path):
    empty_table = pq.read_schema(f"{small_dir}/documents.parquet").empty_table()
    assert (
        corpus_pipeline.run_pipeline(
            spark, make_data_dir(tmp_path, small_dir, empty_table)
        ).collect()
        == []
    )
