"""Pseudonymise a corpus by replacing personal data (PII) with realistic surrogates.

Each entity is identified only by a keyed hash, which also seeds the generation of its surrogate. All its mentions
therefore get the same surrogate, across documents and spellings. A surrogate that collides with another entity's
surrogate or with a real entity in the corpus is regenerated, so distinct entities stay distinct and no real value
is reused as a surrogate. Intermediate tables store hashes and formats, never the PII itself.
"""

import hashlib
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.llm.batches import ColumnBatch, map_column, map_rows
from linentrace.llm.documents import (
    DOCUMENT,
    select_versioned_docs,
    stash,
    join_doc_results,
)
from linentrace.llm.entities import (
    STRUCTURED_PII_PREFILTER_PATTERN,
    NAME_PREFILTER_PATTERN,
    canonicalize,
    find_mentions,
    generate_surrogate,
    match_formatting,
)
from linentrace.operators.keyed import aggregate_by_key

_MAX_ATTEMPTS = 100
_MENTION_SCHEMA = "struct<start int, end int, kind string, form string, entity binary>"


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replacements`` column.

    Each replacement holds the original ``start`` and ``end`` offsets, the ``kind`` and the surrogate (``stand_in``).
    Names keep their gender and script. Email and IP addresses, phone, card, account and social security numbers
    and credentials keep their format. The result is deterministic for a given ``secret`` and corpus.

    Texts without PII, including null and empty ones, are unchanged and get an empty list. All rows are processed,
    including those with a null or duplicate id. An existing ``replacements`` column is overwritten.
    """
    if not secret:
        raise ValueError(
            "stand-ins need a secret, or anyone could test a guess against them"
        )
    key = hashlib.sha256(secret.encode()).digest()
    texts_df = select_versioned_docs(docs).withColumn("text", F.make_valid_utf8("text"))
    detected_df = map_rows(
        texts_df,
        partial(_detect_mentions, key=key),
        f"doc_id long, version long, mentions array<{_MENTION_SCHEMA}>",
    )
    mentions_df = stash(detected_df.select(*DOCUMENT, F.inline("mentions")), "mentions")

    replacement = F.struct("start", "end", "kind", "stand_in")
    mentions_by_doc = mentions_df.join(
        _assign_surrogates(mentions_df, key), "entity"
    ).groupBy(*DOCUMENT)
    annotated_df = join_doc_results(
        docs,
        mentions_by_doc.agg(
            F.sort_array(F.collect_set(replacement)).alias("replacements")
        ),
    )
    text_with_replacements = F.when(
        F.col("replacements").isNotNull(),
        F.struct(F.make_valid_utf8("text").alias("text"), "replacements"),
    )
    return annotated_df.withColumns(
        {
            "text": F.coalesce(
                map_column(
                    annotated_df, text_with_replacements, _apply_replacements, "string"
                ),
                "text",
            ),
            "replacements": F.coalesce("replacements", F.array()),
        }
    )


def _assign_surrogates(mentions_df: DataFrame, key: bytes) -> DataFrame:
    """Map each ``entity`` to a unique surrogate (``stand_in``) that does not collide with any real entity."""
    # Mentions of the same name can have different forms; the maximum is the most informative one.
    entities_df = aggregate_by_key(
        mentions_df,
        ["entity"],
        F.max("kind").alias("kind"),
        F.max("form").alias("form"),
    )
    pending_df = entities_df = stash(entities_df, "entities")
    used_hashes_df = entities_df.select(F.col("entity").alias("drawn"))
    assigned_df = entities_df.select("entity", F.lit("").alias("stand_in")).limit(0)
    for attempt in range(_MAX_ATTEMPTS):
        schema = (
            "entity binary, kind string, form string, stand_in string, drawn binary"
        )
        candidates_df = stash(
            map_rows(
                pending_df,
                partial(_generate_surrogates, key=key, attempt=attempt),
                schema,
            ),
            "draws",
        )
        accepted_df = aggregate_by_key(
            candidates_df, ["drawn"], F.min("entity").alias("winner")
        ).join(used_hashes_df, "drawn", "left_anti")
        flagged_df = candidates_df.join(accepted_df, "drawn", "left").withColumn(
            "won", F.col("entity").eqNullSafe(F.col("winner"))
        )
        flagged_df = stash(flagged_df, "stand-ins")
        assigned_df = assigned_df.unionByName(
            flagged_df.filter("won").select("entity", "stand_in")
        )
        used_hashes_df = used_hashes_df.unionByName(
            flagged_df.filter("won").select("drawn")
        )
        pending_df = flagged_df.filter(~F.col("won")).select(entities_df.columns)
        if pending_df.isEmpty():
            return assigned_df
    raise RuntimeError(
        "the corpus holds so many entities of one format that no free stand-ins are left"
    )


def _hash_entity(kind: str, value: str, key: bytes) -> bytes:
    return hashlib.blake2b(
        f"{kind} {canonicalize(kind, value)}".encode(), key=key, digest_size=16
    ).digest()


def _detect_mentions(batch: pa.RecordBatch, key: bytes) -> ColumnBatch:
    texts = batch["text"].fill_null("")
    structured_pii_mask = np.array(
        pc.match_substring_regex(texts, STRUCTURED_PII_PREFILTER_PATTERN)
    )
    name_mask = np.array(pc.match_substring_regex(texts, NAME_PREFILTER_PATTERN))
    candidate_rows = np.flatnonzero(structured_pii_mask | name_mask)
    mentions = [
        [
            (
                *mention,
                _hash_entity(mention.kind, text[mention.start : mention.end], key),
            )
            for mention in find_mentions(text, structured_pii_mask[row], name_mask[row])
        ]
        for row, text in zip(
            candidate_rows, texts.take(candidate_rows).to_pylist(), strict=True
        )
    ]
    return {
        "doc_id": batch["doc_id"].take(candidate_rows),
        "version": batch["version"].take(candidate_rows),
        "mentions": mentions,
    }


def _generate_surrogates(
    batch: pa.RecordBatch, key: bytes, attempt: int
) -> ColumnBatch:
    columns = batch.to_pydict()
    surrogates = [
        generate_surrogate(
            kind, form, attempt, random.Random(entity + bytes([attempt]))
        )
        for entity, kind, form in zip(
            columns["entity"], columns["kind"], columns["form"], strict=True
        )
    ]
    surrogate_hashes = [
        _hash_entity(kind, surrogate, key)
        for kind, surrogate in zip(columns["kind"], surrogates, strict=True)
    ]
    return columns | {"stand_in": surrogates, "drawn": surrogate_hashes}


def _apply_replacements(rows: pa.Array) -> pa.Array:
    def replace_spans(text: str, replacements: list[dict]) -> str:
        parts, prev_end = [], 0
        for start, end, kind, surrogate in map(dict.values, replacements):
            parts += text[prev_end:start], match_formatting(
                kind, text[start:end], surrogate
            )
            prev_end = end
        return "".join(parts) + text[prev_end:]

    return pa.array(
        [row and replace_spans(**row) for row in rows.to_pylist()], pa.string()
    )
