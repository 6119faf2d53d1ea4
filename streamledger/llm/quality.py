"""Quality rules for documents, with boilerplate lines found across a host's documents.

A text fails by itself when it has too few words or repeats itself. Beyond that,
lines that many documents of one host share (menus, notices, footers) are
boilerplate: they are removed, and a document left with too few words goes.
Equal texts count as one document here, so copies of a good document don't make
its lines boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.tables import WORD, read_documents, written

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
# A line is boilerplate when more documents of its host hold it than both of these allow.
MIN_LINE_DOCUMENTS = 20
MAX_LINE_SHARE = 0.01

_WORD = re.compile(WORD)
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<line:bigint,words:int>>"
)


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Number of words that lie in a run of ``window`` words found more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.array(list(map(hash, words)), np.int64).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only name the runs to compare word by word.
    places: dict[tuple, list[int]] = {}
    for i in np.flatnonzero(np.isin(runs, twice)).tolist():
        places.setdefault(tuple(words[i : i + window]), []).append(i)
    covered = np.zeros(len(words), bool)
    for found in places.values():
        if len(found) > 1:
            for i in found:
                covered[i : i + window] = True
    return int(covered.sum())


def line_code(line: str) -> int:
    """Hash of a line without regard to case, spacing and digits."""
    plain = re.sub(r"[0-9]+", "0", " ".join(line.lower().split()))
    return xxhash.xxh64_intdigest(plain.encode()) - (1 << 63)


def measure(text: str | None) -> tuple:
    """The measures of one text and its distinct lines with a word, each with its number of words."""
    text = text or ""
    words = _WORD.findall(text)
    seen: set[str] = set()
    repeated, lines = 0, {}
    for line in text.split("\n"):
        n = len(_WORD.findall(line)) if line else 0
        if not n:
            continue
        if line in seen:
            repeated += 1
        seen.add(line)
        code = line_code(line)
        lines[code] = lines.get(code, 0) + n
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), sum(map(len, words)), symbols, repeated, repeated_words(words), list(lines.items())


def measures(text: Column) -> Column:
    """Struct of the measures of a text; null counts as empty."""

    @F.pandas_udf(_MEASURES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=names)

    return of(text)


def boilerplate_lines(measured: DataFrame) -> DataFrame:
    """Lines that too many different texts of a host hold: ``host``, ``line``.

    ``measured`` has ``host``, ``text_code`` and ``lines``.
    """
    texts = measured.groupBy("host").agg(F.count_distinct("text_code").alias("texts"))
    held = measured.select("host", "text_code", F.explode("lines.line").alias("line")).distinct()
    held = held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > MIN_LINE_DOCUMENTS)
    return (
        held.join(texts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
        .where(F.col("holders") > F.col("texts") * MAX_LINE_SHARE)
        .select("host", "line")
    )


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document: one row for each row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` (the host) and ``text``. Returned:
    ``doc_id``, ``text_code``, the measures, ``base_failed``, ``removed_lines``
    (hashes of its boilerplate lines), ``words_left`` without them, and ``kept``.
    Null and empty texts have no words and fail; a null host is a host of its own.
    """
    measured = docs.select(
        "doc_id", F.col("source").cast("string").alias("host"), F.xxhash64("text").alias("text_code"),
        measures(F.col("text")).alias("m"),
    ).select("doc_id", "host", "text_code", "m.*")
    measured = written(measured.withColumn("row", F.monotonically_increasing_id()), "measures")
    common = boilerplate_lines(measured).select(F.col("host").alias("h"), F.col("line").alias("l"))
    lines = measured.select("row", "host", F.inline("lines"))
    removed = (
        lines.join(common, lines.host.eqNullSafe(common.h) & (lines.line == common.l))
        .groupBy("row").agg(F.collect_list("line").alias("removed_lines"), F.sum("words").alias("removed_words"))
    )
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
    left = words - F.coalesce(F.col("removed_words"), F.lit(0))
    return measured.join(removed, "row", "left").select(
        "doc_id", "text_code", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        left.alias("words_left"), (~failed & (left >= MIN_WORDS)).alias("kept"),
    )


def _without(text: Column, removed: Column) -> Column:
    @F.pandas_udf("string")
    def strip(texts: pd.Series, codes: pd.Series) -> pd.Series:
        def rest(t: str, gone: set[int]) -> str:
            return "\n".join(x for x in t.split("\n") if not x.strip() or line_code(x) not in gone) if gone else t

        return pd.Series([rest(t, set(c)) for t, c in zip(texts, codes)], dtype=object)

    return strip(text, removed)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns as in ``docs``.

    ``n_chars``, where there is one, follows the text.
    """
    verdicts = judge(docs).where("kept").groupBy("doc_id", "text_code").agg(
        F.max(F.sort_array("removed_lines")).alias("removed")
    ).select(F.col("doc_id").alias("kept_id"), F.col("text_code").alias("kept_code"), "removed")
    # All columns of the documents stay in one struct, so none clashes with those of the verdicts.
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_code"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_code") == F.col("kept_code"))
    kept, changed = rows.join(verdicts.hint("shuffle_hash"), same), F.size("removed") > 0
    text = F.col("document")["text"]
    kept = kept.withColumn("text", F.when(changed, _without(text, F.col("removed"))).otherwise(text))
    columns = {c: F.col("document")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return kept.select(*[c.alias(name) for name, c in columns.items()])


def judged_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_documents(spark, tables_dir)).drop("text_code", "removed_lines")
