"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use for intermediate and output columns.
CONFLICTING_NAMES = """
    row document id version node other size reach bucket component digest chunk place recipe count kept n_rows
    key range shard slot length draw number run offset piece ids score predicted label features n_tokens block
    epoch weight position budget task dimensions rank
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_NAMES, "odd. name"] if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in names])


def words(
    seed: object, count: int, syllables: str = "ba ke di lo mu ra se ti no vu ha pe"
) -> list[str]:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed: object, count: int, **options: str) -> str:
    """Generate `count` random words, grouped into nine-word sentences."""
    word_list = words(seed, count, **options)
    return " ".join(
        " ".join(word_list[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` random words with tokens unique to the seed and word position."""
    tokens = text.split()
    for index in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[index] = f"{seed}x{index}"
    return " ".join(tokens)


# Covers a null in each column; empty, blank and very long texts; a duplicate row; and an id with two different texts.
EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "aa", None),
    (None, generate_prose("nameless", 30), "aa", "web"),
    (5, generate_prose("long", 60_000), "aa", "books"),
    (6, generate_prose("twice", 30), "aa", "web"),
    (6, generate_prose("twice", 30), "aa", "web"),
    (7, generate_prose("one", 30), "aa", "web"),
    (7, generate_prose("other", 30), "aa", "web"),
]
