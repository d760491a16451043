"""Helpers that build small tables for the corpus tests. All text is synthetic."""

import random

from pyspark.sql import functions as F

from foldwise.runtime import create_small_dataframe

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    *(
        "digest",
        "rank",
        "node",
        "component",
        "count",
        "size",
        "part",
        "position",
        "row",
        "kept",
    ),
    *(
        "label",
        "score",
        "seeds",
        "shard",
        "page",
        "host",
        "capture",
        "message",
        "_route",
        "a.b",
    ),
)


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame with extra columns operators must ignore."""
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    )


def pages(spark, rows):
    schema = "page_id BIGINT, url STRING, html STRING"
    return with_clashing_columns(create_small_dataframe(spark, rows, schema))


def words(seed, n_words):
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "ve",
        "or",
        "bi",
        "né",
        "zu",
        "pa",
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed, n_words):
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
