"""Queries that run each corpus operator on full tables with its standard parameters, as ``query(spark, data_dir)``.

When the full output would be as large as the corpus, the query returns sizes and digests instead. Queries that can
be expressed in SQL have a DuckDB equivalent named ``<NAME>_SQL``, which the tests use as the reference.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.llm import bpe
from linentrace.llm.byte_repeats import remove_repeated_bytes
from linentrace.llm.contamination import flag_contaminated
from linentrace.llm.language import fit_language_models, identify_language
from linentrace.llm.lines import remove_similar_lines
from linentrace.llm.near_duplicates import near_duplicate_groups
from linentrace.llm.neighbours import nearest_neighbours
from linentrace.llm.sharding import (
    document_size,
    infer_shard_layout,
    read_shards,
    reshard,
)
from linentrace.llm.surrogates import replace_personal_data
from linentrace.llm.word_repeats import remove_repeated_words
from linentrace.sources.files import new_shared_path

# Spark config key for the secret used to generate surrogates. The default is public and only suitable for testing.
SECRET_SETTING = "spark.linentrace.surrogates.secret"
_TRIAL_SECRET = "trial"

_WORD = r"[^\x20\x09-\x0D]+"


def _similar_pairs_sql(table: str, key: str) -> str:
    """Build SQL for the (``earlier``, ``later``) key pairs whose ``elements`` have Jaccard similarity >= 0.8."""
    exploded_sql = f"(SELECT {key} AS id, len(elements) AS size, unnest(elements) AS element FROM {table})"
    return f"""(
        SELECT a.id AS earlier, b.id AS later FROM {exploded_sql} a JOIN {exploded_sql} b USING (element)
        WHERE a.id < b.id AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.read_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and closest match."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "item_id", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using models fitted on the 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_language_models(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_char",
        "rejected",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
    windows AS (
        SELECT doc_id, place, md5_number(data[place : place + 399]) AS digest
        FROM (SELECT *, unnest(range(1, octet_length(data) - 398)) AS place FROM texts)),
    marks AS (
        SELECT doc_id, place, true AS repeats FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1
        UNION ALL SELECT doc_id, octet_length(data) + 1, false FROM texts),
    gaps AS (
        SELECT *, lag(place + 400, 1, 1) OVER (PARTITION BY doc_id ORDER BY place) AS since FROM marks
        QUALIFY since < place OR since = 1),
    remains AS (
        SELECT doc_id, octet_length(data) AS n_bytes, count(*) FILTER (repeats) AS n_spans,
            unhex(string_agg(if(since < place, hex(data[since : place - 1]), ''), '' ORDER BY place)) AS kept
        FROM gaps JOIN texts USING (doc_id) GROUP BY ALL)
    SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256
    FROM remains"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into 40 shards of equal byte size and return each document's shard and slot."""
    old_layout = infer_shard_layout(read_table(spark, data_dir, "documents"))
    new_layout, _ = reshard(spark, old_layout, 40, new_shared_path(spark, "shards"))
    return read_shards(spark, new_layout).select(
        "doc_id",
        document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents and return per-document counts and a digest of the rest."""
    deduplicated_df = remove_repeated_words(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "text",
        "spans",
        F.regexp_extract_all("kept", F.lit(_WORD), 0).alias("kept"),
    )
    n_words = F.when(
        F.size("spans") > 0, F.regexp_count("text", F.lit(_WORD))
    ).otherwise(F.size("kept"))
    return deduplicated_df.withColumn("n_words", n_words.cast("long")).select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD}') AS words FROM documents),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(array_to_string(list(word) OVER ahead, ' ')) END AS digest
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (
        SELECT *, bool_or(known) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM (
            SELECT *, digest IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY digest) AS known FROM windows))
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY ALL"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines similar to an earlier line and return each text with its original and removed line counts."""
    deduplicated_df = remove_similar_lines(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")


DEDUPLICATED_LINES_SQL = f"""
    WITH lines AS (
        SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
            list_distinct(regexp_extract_all(lower(line), '{_WORD}')) AS elements
        FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
              FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''))),
    judged AS (SELECT *, place IN (SELECT later FROM {_similar_pairs_sql("lines", "place")}) AS removed FROM lines)
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), text[:0]) AS text,
        count(line) AS n_lines, count(line) FILTER (removed) AS n_removed
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, documents.text"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and a Jaccard threshold of 0.8."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD}') AS words
        FROM documents),
    shingled AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[place : place + 3], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS elements
        FROM texts),
    pairs AS {_similar_pairs_sql("shingled", "doc_id")},
    links(one, other) AS (FROM pairs UNION ALL SELECT later, earlier FROM pairs),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, len(elements) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
    FROM shingled JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each text with its replacement count."""
    secret = spark.conf.get(SECRET_SETTING, _TRIAL_SECRET)
    pseudonymised_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), secret
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("replacements").cast("long").alias("n_replaced")
    )
