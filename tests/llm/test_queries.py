"""End-to-end query tests on the sample corpus, using brute-force references, round trips and held-out accuracy."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from linentrace.llm import queries
from tests.llm import brute_force
from tests.llm.support import make_corpus, generate_texts_with_duplicates
from tests.support import assert_equals_sql, collect_rows


@pytest.fixture(scope="module")
def folder(sample_dirs):
    return str(sample_dirs / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return read(folder, "documents", "doc_id", "text")


def read(data_dir, table, *columns):
    return sorted(
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    )


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def collect_typed_rows(df, *expected_types):
    assert [dtype for _, dtype in df.dtypes] == list(expected_types)
    return collect_rows(df)


@pytest.mark.parametrize(
    "name",
    ["repeated_bytes", "repeated_words", "deduplicated_lines", "near_duplicates"],
)
def test_query_matches_reference_sql_on_texts_with_duplicates(spark, tmp_path, name):
    make_corpus(spark, generate_texts_with_duplicates(1, 80, 150)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_equals_sql(
        getattr(queries, name)(spark, str(tmp_path)),
        tmp_path,
        getattr(queries, f"{name.upper()}_SQL"),
    )


def test_token_digests(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    assert collect_typed_rows(
        queries.token_digests(spark, folder), "bigint", "bigint", "string", "string"
    ) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids)).encode()),
            digest(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded
    ]


def test_benchmark_contamination(spark, folder, docs):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*[words[offset:] for offset in range(n)], strict=False))

    def find_overlapping_docs(n):
        benchmark_ngrams = set().union(
            *[extract_ngrams(text, n) for (text,) in read(folder, "benchmark", "text")]
        )
        return {
            (doc_id,)
            for doc_id, text in docs
            if not benchmark_ngrams.isdisjoint(extract_ngrams(text, n))
        }

    flagged = set(
        collect_rows(
            queries.benchmark_contamination(spark, folder).filter("contaminated"),
            "doc_id",
        )
    )
    assert set() < find_overlapping_docs(13) <= flagged <= find_overlapping_docs(7)


def test_document_languages(spark, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))
    actual = collect_rows(
        queries.document_languages(spark, folder),
        "doc_id",
        "held_out",
        "lang_pred",
        "rejected",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    eval_rows = [row for row in actual if row[1] and labels[row[0]] and row[2] != "und"]
    assert np.mean([labels[doc_id] == lang for doc_id, _, lang, _ in eval_rows]) >= 0.97
    assert np.mean([rejected for *_, rejected in eval_rows]) <= 0.01


def test_repeated_bytes(spark, folder, docs):
    byte_counts = {doc_id: len((text or "").encode()) for doc_id, text in docs}
    assert collect_typed_rows(
        queries.repeated_bytes(spark, folder), *["bigint"] * 4, "string"
    ) == [
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(retained),
            n_spans,
            digest(retained),
        )
        for doc_id, (retained, n_spans) in brute_force.kept_bytes(docs, 400).items()
    ]


def test_balanced_shards(spark, folder, docs):
    actual = collect_typed_rows(
        queries.balanced_shards(spark, folder),
        *["bigint"] * 3,
        "string",
        "int",
        "bigint",
        "int",
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert [row[:4] for row in actual] == [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    shard_sizes = Counter()
    row_counts = Counter(row[4] for row in actual)
    for row in actual:
        shard_sizes[row[4]] += row[1]
    assert sorted(row[4:6] for row in actual) == [
        (shard, pos) for shard in range(40) for pos in range(row_counts[shard])
    ]
    assert len(shard_sizes) == 40 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_repeated_words(spark, folder, docs):
    word_counts = {doc_id: len((text or "").encode().split()) for doc_id, text in docs}
    assert collect_typed_rows(
        queries.repeated_words(spark, folder), *["bigint"] * 3, "string"
    ) == [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained),
            digest(b" ".join(retained)),
        )
        for doc_id, retained in brute_force.kept_words(docs, 50).items()
    ]


def test_deduplicated_lines(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.001")
    actual = dict(
        collect_rows(queries.deduplicated_lines(spark, data_dir), "doc_id", "text")
    )
    assert actual == brute_force.deduplicate_lines(
        read(data_dir, "documents", "doc_id", "text"), "0.8"
    )


def test_embedding_neighbours(spark, folder):
    ids, embeddings = map(
        np.array, zip(*read(folder, "embeddings", "vec_id", "embedding"), strict=True)
    )
    ground_truth = set()
    for query_idx in np.flatnonzero(ids % 20 == 0):
        nearest = np.argsort(-(embeddings @ embeddings[query_idx]), kind="stable")
        ground_truth |= {
            (ids[query_idx], vec_id)
            for vec_id in ids[nearest[nearest != query_idx][:20]]
        }
    actual = collect_typed_rows(
        queries.embedding_neighbours(spark, folder), "bigint", "int", "bigint", "double"
    )
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.95 * len(ground_truth)


def test_near_duplicates(spark, folder, docs):
    assert collect_typed_rows(
        queries.near_duplicates(spark, folder), *["bigint"] * 3, "boolean"
    ) == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in brute_force.find_connected_components(
            docs, 4, "0.8"
        ).items()
    ]


def test_pseudonymised_documents(spark, folder, docs):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{40}|\d{16}"
    )
    actual = collect_rows(queries.pseudonymised_documents(spark, folder))
    assert sum(n_replaced for *_, n_replaced in actual) > 50
    for (_, before), (_, after, n_replaced) in zip(docs, actual, strict=True):
        pii_values = pii_pattern.findall(before or "")
        assert n_replaced == len(pii_values) == len(pii_pattern.findall(after or ""))
        assert not any(value in after for value in pii_values)
        assert pii_pattern.split(before or "") == pii_pattern.split(after or "")
