"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row row_key digest words size count node group score spans start end length window shingle position stratum "
    "level block canonical host listed leads payload head token_ids offset toxic quality"
).split()

# Null, empty and whitespace-only texts, a duplicate row, an ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "one"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "first text of this id"),
    (905, "second text of this id"),
    (None, "a row without an id"),
    (None, None),
    (-7, "Ünïcode stays 😀 in one\x1fword İ"),
]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def random_words(
    seed,
    n_words,
    syllables=("ba", "ko", "mi", "ru", "te", "zo", "la", "ne", "pu", "di"),
):
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def to_multiset(df, *columns):
    """Collect the selected columns into a Counter of rows, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
