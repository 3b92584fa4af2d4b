"""Test the positional index and benchmark overlap against a brute-force document scan."""

import hashlib
import random

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    tokenize,
)
from turnout.llm import queries
from turnout.llm.decontamination import measure_contamination, drop_contaminated
from turnout.llm.positional_index import build_index
from turnout.operators.frames import create_local_frame


def tokenize_terms(text):
    return tokenize(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def items(spark, rows):
    return create_local_frame(spark, rows, "item_id long, text string")


def reference_phrase_matches(words, phrase, slop):
    """Yield ``(start, stop, gaps)`` for the shortest match at each start position."""
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        num_matched = 0
        for stop, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            num_matched += word == phrase[num_matched]
            if num_matched == len(phrase):
                yield start, stop, stop - start - len(phrase)
                break


def reference_contamination(texts, benchmark):
    """Yield each document's ID, total and matched word counts, item IDs and contamination flag."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = tokenize_terms(text)
        for start in range(max(len(words) - 9, len(words) > 0)):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts:
        words = tokenize_terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


@pytest.mark.parametrize("slop", [0, 3])
def test_index_search_matches_reference(crowded, tmp_path, slop):
    rng = random.Random(slop)
    texts = [(i, random_text(i, rng.randrange(40), 4)) for i in range(50)]
    phrases = [
        (i, tokenize_terms(random_text(100 + i, 1 + i % 6, 5))) for i in range(24)
    ]
    index = build_index(documents(crowded, texts), str(tmp_path / "index"))
    empty_phrases = [(98, []), (99, None)]
    phrases_df = create_local_frame(
        crowded, phrases + empty_phrases, "item_id long, terms array<string>"
    )
    assert index.postings().select("segment").distinct().count() > 3
    assert sort_rows(
        index.search(phrases_df, slop).drop("segment", "ordinal")
    ) == sort_rows(
        (item_id, doc_id, *match)
        for item_id, phrase in phrases
        for doc_id, text in texts
        for match in reference_phrase_matches(tokenize_terms(text), phrase, slop)
    )


def test_edge_case_documents_and_items_match_reference(crowded, tmp_path):
    passage = random_text(7, 25).split()
    benchmark = [
        *[(10, " ".join(passage))] * 2,
        (2, " ".join(passage[5:18])),
        (3, "SAME, same!"),
        (4, " ".join(dict(EDGE_CASE_DOCUMENTS)[6].split()[-12:])),
        (5, "éa\u00a0b"),
        (None, "without an id"),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        *EDGE_CASE_DOCUMENTS,
        (20, "Before: " + "_".join(passage[3:20]).upper() + " after"),
        (21, " ".join(passage[:9])),
        (22, " ".join(passage[9:18])),
        (23, " ".join([*passage[:5], "inserted", *passage[5:10]])),
    ]
    index = build_index(
        with_conflicting_columns(documents(crowded, texts)), str(tmp_path / "index")
    )
    result = measure_contamination(
        index, with_conflicting_columns(items(crowded, benchmark)), slop=1
    ).collect()
    assert sort_rows(row[:5] for row in result) == sort_rows(
        reference_contamination(texts, benchmark)
    )
    assert {row.doc_id: row.n_near for row in result if row.n_near != row.n_hit} == {
        23: 11
    }


def test_rows_sharing_an_id_are_filtered_independently(spark):
    clean_rows = [(1, "nothing here"), (None, "nor here"), (2, None), (2, None)]
    input_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, "The Answer"), (None, "so the answer.")])
    )
    result = drop_contaminated(input_df, items(spark, [(1, "the answer")]))
    assert result.columns == input_df.columns
    assert sort_rows(result) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_empty_tables(spark, tmp_path):
    index = build_index(documents(spark, []), str(tmp_path / "index"))
    assert measure_contamination(index, items(spark, [(1, "text")])).collect() == []
    assert drop_contaminated(
        documents(spark, [(1, "a")]), items(spark, [])
    ).collect() == [(1, "a")]


def test_query_matches_reference(spark, medium_dir):
    texts = read_table_rows(medium_dir, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        texts, read_table_rows(medium_dir, "benchmark", "item_id", "text")
    )

    def digest(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (*fields, len(ids), digest(ids), is_contaminated)
        for *fields, ids, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    result = queries.benchmark_overlap(spark, medium_dir)
    assert sort_rows(result.drop("n_near")) == sort_rows(expected)
