"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayline.operators.bounded import create_local_dataframe

SYLLABLES = "ba ce di fo gu ha ji ka le mi no pü ra sé ti vo".split()

# Column names that the operators use internally, included to test for name collisions.
CLASHING_NAMES = (
    """doc key row rank hash content score label features found spans ids word n_words
    sha256 first source component _salt prediction units hashes""".split()
)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_sentence(rng: random.Random, n_words: int = 12) -> str:
    return " ".join(words(rng, n_words)).capitalize() + "."


def random_prose(rng: random.Random, n_lines: int = 5) -> str:
    return "\n".join(random_sentence(rng, rng.randint(8, 20)) for _ in range(n_lines))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, duplicates, and one ID with two texts."""
    rng = random.Random(0)
    duplicate_text = random_prose(rng)
    null_id_text = random_prose(rng)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, random_prose(rng, 4000)),
        (9005, "x" * 20_000),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, random_prose(rng)),
        (9007, "Ünï 漢字 🙂 \x00 end"),
        (9008, null_id_text),
        (None, null_id_text),
        (None, random_prose(rng)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        2
    )
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def distinct_sorted_by_id(rows: list[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by ascending ID, nulls last."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )


def assert_rows(actual: DataFrame, expected) -> None:
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)
