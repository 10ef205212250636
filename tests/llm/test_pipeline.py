"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from reviewrank.llm.corpus import TABLES
from reviewrank.sources.scratch import stage
from tests.llm.texts import replace_words, random_words, with_conflicting_columns
from tests.support import as_rows, make_df, read_rows, sample_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


def test_each_stage_removes_its_target_content(spark, data_dir):
    high_quality_ids = {row[0] for row in read_rows(data_dir, "labels") if row[1]}
    texts = {
        row[1] for row in read_rows(data_dir, "documents") if row[0] in high_quality_ids
    }
    a, b, c = (text.split()[200:500] for text in sorted(texts, key=len)[-30::10])
    benchmark_words = read_rows(data_dir, "benchmark")[0][1].split()
    # The spam and the email address are synthetic.
    spam = [f"{word.upper()}!!" for word in a[:30]] * 5
    words_by_id = {
        1: a,
        2: spam,
        3: a,
        4: replace_words(a, 9),
        5: b + benchmark_words,
        6: [*c, "jo@example.org"],
        7: [],
    }
    rows = [
        (doc_id, " ".join(words), None, None, 0)
        for doc_id, words in words_by_id.items()
    ]
    rows += [rows[0], (8, None, None, None, None)]
    docs_df = with_conflicting_columns(make_df(spark, rows, TABLES["documents"]))

    columns, ids_per_stage = docs_df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, data_dir))
        ids_per_stage.append(
            sorted(row[0] for row in as_rows(docs_df.select("doc_id")))
        )
    assert ids_per_stage == [[1, 1, 3, 4, 5, 6], [1, 5, 6], [1, 6], [1, 6], [1, 6]]
    assert docs_df.filter("text LIKE '%jo@example.org%'").isEmpty()


def test_sample_corpus_is_filtered_deduplicated_and_mixed(spark, data_dir):
    mixed_rows = as_rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "text"))
    low_quality_ids = {row[0] for row in read_rows(data_dir, "labels") if not row[1]}
    benchmark_items = [row[1] for row in read_rows(data_dir, "benchmark")]
    row_counts = Counter(mixed_rows)
    assert len(row_counts) == len({text for _, text in row_counts}) > 400 and max(
        row_counts.values()
    ) in (2, 3)
    assert not any(
        doc_id in low_quality_ids or any(item in text for item in benchmark_items)
        for doc_id, text in row_counts
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    docs_df = make_df(spark, [], TABLES["documents"])
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir))
    assert as_rows(docs_df) == []


@pytest.mark.parametrize(
    "name", ["near_duplicates", "decontamination", "pii", "mixing"]
)
def test_downstream_stages_handle_blank_and_long_texts_in_isolation(
    spark, data_dir, name
):
    texts = {1: None, 2: "", 3: " ".join(random_words(100_000, 1))}
    docs_df = make_df(
        spark, [(*row, None, None, None) for row in texts.items()], TABLES["documents"]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs_df), data_dir
    )
    expected_ids = {"near_duplicates": [1, 3], "mixing": [3]}.get(name, [1, 2, 3])
    assert sorted(as_rows(result_df.select("doc_id", "text"))) == [
        (doc_id, texts[doc_id]) for doc_id in expected_ids
    ]
