"""Helpers for generating synthetic text and small document DataFrames."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names used by the operators, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "hash kept keep_id group_size count component root bucket matches score lang_pred lines chunks "
    "ids route host blocks payload digest original size weight repeated_key _salt"
).split()


def random_words(count: int, seed: int | str) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    letters = "abcdefghilmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(4, 11))) for _ in range(count)]


def random_text(word_count: int, seed: int | str) -> str:
    return " ".join(random_words(word_count, seed))


def make_documents_df(spark: SparkSession, records) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs or texts (IDs from 0), plus `CLASHING_COLUMNS`."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(records)
    ]
    return with_clashing_columns(make_df(spark, pairs, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record[df.columns[0]]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id
