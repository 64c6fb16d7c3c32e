"""Small test corpora. All words, names and numbers in them are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma".split(),
    "bb": "sch ung ein ber lich keit zu ge ö ü".split(),
    "cc": "при вет мир да ро го ло ва ни ка".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc version score spans lines row piece label features count rank root".split()
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "12 345 !?"),
    (9006, "😀 \x00 \x01 a b É"),
    (9007, "this row comes twice"),
    (9007, "this row comes twice"),
    (None, "this row has no id"),
    (None, None),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def documents(
    spark: SparkSession, rows, schema_ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with extra name-colliding and map columns that operators must tolerate."""
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    return make_df(spark, rows, schema_ddl).withColumns(
        extra_columns | {"tags": F.expr("map('k', 'v')")}
    )


def check_and_select_id_text(filtered_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Check that a filter preserved all input columns, then select ``doc_id`` and ``text``."""
    assert filtered_df.dtypes == input_df.dtypes
    columns_unchanged = " AND ".join(
        f"`{name}` = '{name}'" for name in CLASHING_COLUMNS
    )
    return filtered_df.where(columns_unchanged).select("doc_id", "text")
