"""Text preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the output of the previous stage and the data directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.llm import bpe
from linentrace.llm.contamination import flag_contaminated
from linentrace.llm.documents import stash
from linentrace.llm.language import fit_language_models, identify_language
from linentrace.llm.lines import remove_similar_lines
from linentrace.llm.near_duplicates import drop_near_duplicates
from linentrace.llm.queries import load_default_vocabulary, is_held_out, read_table
from linentrace.session import session_builder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the language models fitted on ``docs``.

    Documents without a ``lang`` or an id are classified like any other. Duplicate rows get the same result.
    """
    models = fit_language_models(docs.filter(~is_held_out()))
    return (
        identify_language(_nest_row(docs), models)
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and update ``n_chars`` if the column exists.

    Documents whose words are all removed are dropped. Documents with no lines removed, including those with
    null or empty text or without an id, pass through unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduplicated = remove_similar_lines(_nest_row(docs)).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    return deduplicated.select(
        F.inline(F.array(F.when(is_unchanged, F.col("row")).otherwise(updated_row)))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster and one row per id.

    Documents without words or without an id are not clustered and are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item of the ``benchmark`` table. Null and empty texts are retained."""
    flagged = flag_contaminated(_nest_row(docs), read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips``, which is true if the ids decode to the original text.

    Null and empty texts have no tokens. Existing columns with these names are overwritten, and a column
    named ``decoded`` is dropped.
    """
    vocabulary = load_default_vocabulary()
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    tokenized = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return tokenized.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns, so operators cannot overwrite the originals."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main() -> None:
    """Run all stages on a folder of tables and write the tokenized documents."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
