"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, code string, _id string, _a string"


def sentence(seed: int, words: int = 12) -> str:
    """A made-up sentence; the same seed gives the same one."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(words)) + "."


def text(seed: int, lines: int = 8) -> str:
    return "\n".join(sentence(1000 * seed + i) for i in range(lines))


def table(spark: SparkSession, texts: dict, sources: dict | None = None) -> DataFrame:
    """Documents with the given texts, and columns whose names the jobs use inside."""
    sources = sources or {}
    rows = [(i, t, "xx", sources.get(i, "a"), len(t or ""), "mine", "mine", "mine", "mine") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def odd_table(spark: SparkSession) -> DataFrame:
    """Nulls in every column, repeated rows, empty, long and unusual texts."""
    long = " ".join(sentence(i) for i in range(4000))
    rows = [
        (1, text(1), "xx", "a", 10, "r", "c"), (1, text(1), "xx", "a", 10, "r", "c"), (2, None, None, None, None, None, None),
        (None, text(2), "xx", "b", 1, None, None), (None, None, None, None, None, None, None), (3, "", "xx", "", 0, "", ""),
        (4, long, "xx", "a", len(long), "r", "c"), (5, "a " * 3000, "xx", "b", 6000, "r", "c"), (6, " \t\n", "xx", "b", 3, "r", "c"),
        (7, "漢字 \U0001f600 é \x00 İ", "xx", "b", 9, "r", "c"),
    ]
    return spark.createDataFrame([(*r, None, "mine") for r in rows], SCHEMA)
