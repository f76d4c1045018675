"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "two words",
    "É é\u00a0joined\u2003too\x85 \x1c\x00",
    "12 34 !?",
    "😀 漢字 ▁ ▁▁x",
    "  padded  \n\n",
    "x" * 5000,
    "x" * 4999 + "y",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    a b bucket cohort component_id count depth distance draw group hash host kept level margin message n_words number
    offset position root row rule score shard size slot spans token_ids trust verdict
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_words(
    rng: random.Random, length: int, syllables: str = "ka to mi ra su ne lo vi da pe"
) -> list[str]:
    """Generate random words from the given syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [
        f"new{rng.randrange(10**9)}" if index in positions else word
        for index, word in enumerate(words)
    ]
