"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zü ñé".split()
# Names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMNS = [
    *"doc id row group size rank start end bucket node member origin draw score shard".split(),
    *["_doc", "_found", "_mark", "_salt", "_origin", "_kept", "odd name", "a.b"],
]


def generate_text(rng: Random, num_words: int) -> str:
    syllables = (rng.choices(SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: DataFrame, but: tuple[str, ...] = ()) -> bool:
    records = rows.collect()
    return all(
        row[name] == "mine"
        for row in records
        for name in CONFLICTING_COLUMNS
        if name not in but
    )
