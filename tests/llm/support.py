"""Helpers for building synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with three partitions."""
    return make_df(spark, schema, *rows).repartition(3)


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus ``extra_columns``, all set to ``"mine"``."""
    internal_columns = (
        "version",
        "start",
        "end",
        "n",
        "row",
        "doc",
        "file",
        "_",
        "_key",
        "_hash",
        "odd.name",
    )
    return docs.withColumns(
        {name: F.lit("mine") for name in (*internal_columns, *extra_columns)}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that column names are unique and spot-check that ``add_conflicting_columns`` values are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    assert result.select(
        "version", "start", "row", "_", "`odd.name`"
    ).distinct().collect() == [("mine",) * 5]


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi su té ra ne öz bu wi"
) -> list[str]:
    """Generate ``count`` random words of one to four syllables each."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def generate_texts_with_duplicates(
    seed: int, count: int, length: int
) -> list[tuple[int, str | None]]:
    """Generate (doc_id, text) rows with exact and near duplicates, shared passages, periodic text and edge cases."""
    rng = random.Random(seed)
    shared_passage = generate_words(rng, length // 2)
    word_lists = [generate_words(rng, length)]
    while len(word_lists) < count:
        new_words = generate_words(rng, rng.randint(1, length))
        candidates = [
            new_words,
            rng.choice(word_lists),
            apply_random_edits(rng, rng.choice(word_lists), rng.randint(1, 4)),
            apply_random_edits(rng, word_lists[0], rng.randint(1, 5)),
            new_words[:3] + shared_passage + new_words[3:],
            new_words[: rng.randint(1, 3)] * rng.randint(2, length),
        ]
        word_lists.append(rng.choice(candidates))
    texts = [
        rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in word_lists
    ]
    texts += [
        None,
        None,
        "",
        " \r\n",
        "　",
        texts[0].upper(),
        f" {texts[0]}\x0b",
        "\x00" * length,
    ]
    return list(zip(rng.sample(range(-50, 10 * count), len(texts)), texts, strict=True))
