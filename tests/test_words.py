"""Word count: tokenising rules, the worked cases, and laws against a plain-Python count."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamledger.plans import words
from streamledger.sources.tables import TEXT_LINES, read_table

from .compare import spark_rows

UTC = dt.timezone.utc


def lines(spark, values):
    data = [(None, v, 0, i, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, TEXT_LINES)


def python_tokens(line):
    """The tokenising rules in plain Python: lower, split on U+0020, trailing empties dropped."""
    parts = line.lower().split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return [""] if line == "" else parts


@pytest.mark.parametrize(
    "line, tokens",
    [("", [""]), (" ", []), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
     ("a \n", ["a", "\n"]), ("a\tb", ["a\tb"]), ("A B", ["a b"]), ("x\r\n", ["x\r\n"])],
)
def test_tokens(spark, line, tokens):
    got = words.tokenize(lines(spark, [line])).orderBy("pos").collect()
    assert [r.word for r in got] == tokens
    assert [r.pos for r in got] == list(range(len(tokens)))


def test_lower_uses_full_unicode_mapping(spark):
    text = "İSTANBUL ΟΔΟΣ Straße ＦＵＬＬ"
    assert [r.word for r in words.tokenize(lines(spark, [text])).orderBy("pos").collect()] == python_tokens(text)


def test_worked_cases(spark):
    # Two spaces in a row leave an empty word between them, and punctuation belongs to its word.
    counted = words.word_count(lines(spark, ["Rain  rain, go", "GO away", "go"]))
    assert sorted(map(tuple, counted.collect())) == [("", 1), ("away", 1), ("go", 3), ("rain", 1), ("rain,", 1)]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_counts_equal_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    df = read_table(spark, folder, "text_lines")
    records = {(r._partition, r._offset): r.value for r in df.collect()}
    expected = collections.Counter(t for v in records.values() if v is not None for t in python_tokens(v))
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == dict(expected)
    rejects = words.text_line_rejects(df).collect()
    assert len(rejects) == sum(v is None for v in records.values())


def test_changelog_rises_and_ends_at_the_count(spark, sf):
    df = read_table(spark, sf, "text_lines")
    log = words.word_count_changelog(df, bucket_seconds=3600)
    ordered = {}
    times = {(r._partition, r._offset): r._ts for r in df.select("_partition", "_offset", "_ts").collect()}
    for r in log.collect():
        ordered.setdefault(r.word, []).append(((times[(r._partition, r._offset)], r._partition, r._offset), r["count"]))
    for word, seq in ordered.items():
        counts = [c for _, c in sorted(seq)]
        assert all(a < b for a, b in zip(counts, counts[1:])), word
    last = {w: max(seq)[1] for w, seq in ordered.items()}
    assert last == {r.word: r["count"] for r in words.word_count(df).collect()}


def test_merge_and_as_of_equal_the_full_count(spark, sf):
    df = read_table(spark, sf, "text_lines")
    full = spark_rows(words.word_count(df))
    assert spark_rows(words.word_count_merge_query(spark, sf)) == full
    t = df.agg(F.percentile_approx(F.unix_micros("_ts"), 0.2)).first()[0]
    cut = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=t)
    assert spark_rows(words.word_count_merge_query(spark, sf, cut=cut)) == full
    end = df.agg(F.max("_ts")).first()[0]
    assert spark_rows(words.word_count_as_of_query(spark, sf, instant=end)) == full


def test_encoded_counts(spark):
    enc = words.encode_word_counts(words.word_count(lines(spark, ["", "b b"]))).collect()
    assert sorted((bytes(r.key), bytes(r.value)) for r in enc) == [(b"", (1).to_bytes(8, "big")), (b"b", (2).to_bytes(8, "big"))]
