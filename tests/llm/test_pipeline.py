"""Test that the packed output reflects every pipeline stage."""

import zlib

import pytest
from pyspark import TaskContext

import corpus_pipeline
from studyloom.llm import batches
from studyloom.llm.documents import keyed, select_texts
from studyloom.runtime.lineage import get_shared_folder
from studyloom.runtime.storage import list_folder_names
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    plain_ids,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(999, 25)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus that exercises every stage; return its directory and the expected output texts."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean = {n: generate_text(n, 200) for n in range(12)} | {
        12: generate_text(12, 5000)
    }
    # The token is a fake credential.
    rejected = {
        20: None,
        21: "",
        22: "12 34",
        23: clean[3].upper(),
        24: f"{generate_text(24, 90)} {BENCHMARK_ITEM}",
    }
    input_texts = (
        clean | rejected | {30: f"{generate_text(30, 90)} token=made-up-value end"}
    )
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in input_texts.items()]
    rows += [
        rows[0],
        (None, "kato", "aa", "s", 4),
        (25, generate_text(25, 90, "жи ще бо"), None, "s", 1),
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir), clean | {
        30: f"{generate_text(30, 90)} token=[REDACTED] end"
    }


@pytest.fixture
def failing_tasks(monkeypatch):
    """Make each text-mapping task fail on its first attempt, after yielding all its batches."""
    original_text_batches = batches.text_batches

    def flaky_text_batches(*args):
        yield from original_text_batches(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(batches, "text_batches", flaky_text_batches)


@pytest.mark.usefixtures("failing_tasks")
def test_only_clean_and_redacted_documents_are_packed(spark, corpus):
    corpus_dir, expected = corpus
    packed = {}
    existing_folders = set(list_folder_names(get_shared_folder(spark)))
    for row in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.offset + row.length <= 4096
        packed[row.doc_id] = packed.get(row.doc_id, b"") + row.ids
    assert packed == {doc_id: plain_ids(text) for doc_id, text in expected.items()}
    assert len(set(list_folder_names(get_shared_folder(spark))) - existing_folders) == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_in_isolation(spark, corpus, name, stage):
    regular_rows = [
        (1, generate_text(1, 60_000)),
        (2, generate_text(2, 80)),
        (3, generate_text(2, 80)),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in regular_rows + EDGE_CASE_ROWS
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    dropped_ids = {"language_id": {901, 902}, "simhash_near_dedup": {3, 902}}.get(
        name, set()
    )
    expected = {
        doc_id: text for doc_id, text, *_ in rows if doc_id not in {None, *dropped_ids}
    }
    result_df = stage(spark, docs_df, corpus[0])
    if name == corpus_pipeline.STAGES[-1][0]:
        packed = dict.fromkeys(expected, b"")
        for row in sorted(result_df.collect()):
            packed[row.doc_id] += row.ids
        assert packed == {
            doc_id: plain_ids(text or "") for doc_id, text in expected.items()
        }
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(result_df.select("doc_id", "text", "size").collect()) == [
            (*document, "x") for document in expected.items()
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs_df, corpus[0])
    assert result_df.count() == 0
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_keyed_context_checks_for_duplicate_ids_only_on_entry(spark):
    docs_df = table(
        spark, [(1, "a"), (1, "b"), (None, "c")], "doc_id long, text string"
    )
    tracker = spark.sparkContext.statusTracker()
    with keyed(docs_df) as outer_df:
        assert outer_df.collect() == [(1, "b")]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nested")
        with keyed(outer_df) as inner_df:
            texts_df = select_texts(inner_df)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert texts_df.collect() == select_texts(docs_df).collect() == [(1, "b")]
    assert tracker.getJobIdsForGroup("nested") == []
