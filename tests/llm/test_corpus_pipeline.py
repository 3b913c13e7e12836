"""Tests that each pipeline stage processes the previous stage's output and handles edge-case rows."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_rows, collect_values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes the documents and benchmark tables and returns their directory."""

    def write_tables(docs, items):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark = make_corpus(spark, enumerate(items), "item_id bigint, text string")
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_expected_documents(spark, tables, monkeypatch):
    rng = random.Random(1)

    def generate_line(num_words=30):
        return " ".join(generate_words(rng, num_words))

    item = generate_line()
    lines = [generate_line() for _ in range(4)]
    texts = {
        "original": "\n".join(lines),
        "foreign": "山の上に雲がある。" * 20,
        "null": None,
        "empty": "",
        "copy": "\n".join(lines),
        "quoting": f"{lines[0]} ka\n{generate_line()}",
        "rewrapped": " ".join(lines),
        "leak": f"{generate_line()} {item} {generate_line()}",
        "long": "\n".join(generate_line() for _ in range(500)),
    }
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, (source, text) in enumerate(texts.items())
    ]
    rows += [
        (doc_id, generate_line(), "north", "clean", -1)
        for doc_id in [*range(100, 200), None]
    ]
    rows += [(300, generate_line(), "north", "twice", -1)] * 2
    docs = add_conflicting_columns(
        make_corpus(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "rejected",
        "kept",
        "n_removed",
        "contaminated",
    )
    stage_outputs = []
    original_stash = corpus_pipeline.stash

    def spy_stash(df, name):
        stage_outputs.append(original_stash(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stash", spy_stash)
    result = corpus_pipeline.run(spark, tables(docs, [item]))

    sources_by_stage = [
        set(collect_values(df, "source")) for df in (docs, *stage_outputs)
    ]
    dropped = [
        before - after
        for before, after in zip(sources_by_stage, sources_by_stage[1:], strict=False)
    ]
    assert dropped == [
        {"foreign", "null", "empty"},
        {"copy"},
        {"rewrapped"},
        {"leak"},
        set(),
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    assert_columns_preserved(result)
    assert (
        collect_rows(result, "score", "kept", "round_trips")
        == [("mine", "mine", True)] * 105
    )
    deduplicated_text = texts["quoting"].partition("\n")[2]
    assert collect_rows(result.filter("n_chars >= 0"), "text", "n_chars") == [
        (deduplicated_text, len(deduplicated_text))
    ]


def test_empty_input_returns_empty_result(spark, tables):
    assert (
        corpus_pipeline.run(
            spark, tables(make_corpus(spark, [], DOCUMENTS_SCHEMA), [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_null_and_blank_texts_pass_through_later_stages(spark, tables, name, stage):
    docs = make_corpus(
        spark, [(), (1, None), (2, ""), (3, ""), (4, " \n")], DOCUMENTS_SCHEMA
    )
    assert collect_rows(
        stage(spark, docs, tables(docs, [None, ""])), *docs.columns
    ) == collect_rows(docs)
