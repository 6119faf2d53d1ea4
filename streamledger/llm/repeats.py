"""Removing byte strings that a corpus holds more than once.

Comparing every position with every other would need a suffix array of the whole
corpus. Instead, texts are parsed into phrases at triggers that a rolling hash
sets, so that equal passages are cut alike wherever they stand. Phrases overlap
by one string length, which puts each string of that length into exactly one
phrase. A phrase found twice is repeated as a whole. What remains are phrases
around the edges of repeated passages: they share a trigger with a different
phrase. Only those, once each, form the dictionary whose suffixes are sorted and
compared by the digest of their first ``length`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.tables import read_documents, written

LENGTH = 200
# Bytes that a trigger is computed from.
TRIGGER = 50
# Different phrases of one trigger that are compared in one go, about 10 MB; more are compared start by start.
TOGETHER = 32_768

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), np.uint64)


class _Powers:
    """Powers of a number modulo 2^64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            self.known = np.concatenate([self.known, self.known * (self.known[-1:] * self.base)])
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def rolling_sums(data: bytes) -> np.ndarray:
    """Prefix sums from which ``string_codes`` reads the hash of any part of ``data``."""
    values = _VALUES[np.frombuffer(data, np.uint8)] * _UP.first(len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def string_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings between ``starts`` and ``ends``; equal strings have equal hashes."""
    return _mixed((sums[ends] - sums[starts]) * _DOWN.first(len(sums))[starts])


def phrases(data: bytes, length: int = LENGTH, trigger: int = TRIGGER) -> tuple[np.ndarray, ...]:
    """Trigger, code, first start and number of starts of each phrase of ``data``.

    A start is a position where a string of ``length`` bytes begins. Its trigger is
    the smallest hash of ``trigger`` bytes within that string; neighbours whose
    trigger stands at the same place make up a phrase, whose code covers all their bytes.
    """
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = rolling_sums(data)
    at = np.arange(len(data) - trigger + 1)
    hashes, width, reach = string_codes(sums, at, at + trigger), 1, length - trigger + 1
    least = hashes
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < reach:
        least = np.minimum(least[: n], least[reach - width :][:n])
    # Past a start that is its own trigger, the next trigger stands elsewhere even if it looks the same.
    starts = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (hashes[: n - 1] == least[:-1])))
    ends = np.append(starts[1:], n)
    return least[starts], string_codes(sums, starts, ends + length - 1), starts, ends - starts


def repeated_starts(found: list[bytes], length: int) -> list[np.ndarray]:
    """For each phrase, which of its starts begin a string that another of them (or itself) holds again."""
    codes = []
    for data in found:
        at = np.arange(len(data) - length + 1)
        codes.append(string_codes(rolling_sums(data), at, at + length))
    together = np.concatenate(codes)
    _, place, count = np.unique(together, return_inverse=True, return_counts=True)
    return np.split(count[place] > 1, np.cumsum([len(c) for c in codes])[:-1])


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    # First position and length of each run of true values.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def _phrase_rows(docs: DataFrame, length: int) -> DataFrame:
    @F.pandas_udf("array<struct<trigger:bigint,phrase:bigint,start:int,n:int>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                trigger, code, start, n = phrases((text or "").encode(), length)
                out.append(list(zip(trigger.view(np.int64).tolist(), code.view(np.int64).tolist(), start.tolist(), n.tolist())))
            yield pd.Series(out)

    return docs.select("row", F.inline(parse("text")))


def _row(docs: DataFrame) -> Column:
    # Rows with the same id and text get the same results and may share a key.
    return F.xxhash64("doc_id", "text")


def _packed(text: Column) -> Column:
    # Texts cross the network compressed.
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        pressed = zstandard.ZstdCompressor(3)
        return pd.Series([pressed.compress((t or "").encode()) for t in texts])

    return pack(text)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def repeated_strings(docs: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """Where strings of ``length`` bytes start that start elsewhere too: ``row``, ``start``, ``n`` starts in turn.

    ``docs`` has ``row``, a key of each document, and ``text``. A start may be
    listed more than once.
    """
    parsed = _phrase_rows(docs, length)
    triggers = parsed.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("times"), (F.min("phrase") == F.max("phrase")).alias("alike")
    )
    triggers = written(triggers.where("times > 1").select("trigger", "alike"), "triggers")
    shared = written(parsed.join(triggers, "trigger"), "phrases")
    whole = shared.where("alike").select("row", "start", "n")

    mixed = shared.where("not alike")
    place = F.struct("row", "start", "n")
    entries = mixed.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("place"))
    entries = written(entries, "dictionary")
    again = entries.where("times > 1").select("trigger", "phrase")
    whole = whole.unionByName(mixed.join(again, ["trigger", "phrase"]).select("row", "start", "n"))

    sizes = entries.groupBy("trigger").agg(F.count(F.lit(1)).alias("phrases"))
    wanted = entries.join(sizes, "trigger").select("trigger", "phrases", "times", "place.*")

    @F.pandas_udf("array<struct<trigger:bigint,phrases:bigint,times:bigint,start:int,n:int,data:binary>>")
    def cut(packed: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for data, own in zip(map(_unpack, packed), parts):
            out.append([(*p.values(), data[p["start"] : p["start"] + p["n"] + length - 1]) for p in own])
        return pd.Series(out)

    per_row = wanted.groupBy("row").agg(F.collect_list(F.struct("trigger", "phrases", "times", "start", "n")).alias("parts"))
    texts = docs.select("row", _packed(F.col("text")).alias("packed"))
    # Rows that share a key hold the same text.
    cuts = texts.join(per_row.hint("shuffle_hash"), "row").dropDuplicates(["row"]).select("row", F.inline(cut("packed", "parts")))
    cuts = written(cuts, "suffixes")

    @F.pandas_udf("array<struct<row:bigint,start:int,n:int>>")
    def compare(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            marks = repeated_starts([p["data"] for p in group], length)
            out.append([(p["row"], p["start"] + a, n) for p, m in zip(group, marks) for a, n in _runs(m)])
        return pd.Series(out)

    few = cuts.where(F.col("phrases") <= together).groupBy("trigger").agg(
        F.collect_list(F.struct("row", "start", "data")).alias("group")
    )
    edges = few.select(F.inline(compare("group")))

    @F.pandas_udf("array<bigint>")
    def codes(batch: pd.Series) -> pd.Series:
        at = lambda d: np.arange(len(d) - length + 1)
        return pd.Series([string_codes(rolling_sums(d), at(d), at(d) + length).view(np.int64) for d in batch])

    many = cuts.where(F.col("phrases") > together).select("row", "start", F.posexplode(codes("data")).alias("at", "code"))
    twice = many.groupBy("code").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("code")
    singly = many.join(twice, "code").select("row", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("n"))
    return whole.unionByName(edges).unionByName(singly)


def covered_runs(starts: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merged byte ranges that the strings beginning at the given starts cover."""
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], (starts + counts + length - 1)[order]
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
    return list(zip(begin[first].tolist(), reach[np.append(first[1:] - 1, len(reach) - 1)].tolist()))


def _apply(docs: DataFrame, length: int, function, kind: str, keep: list[str]) -> DataFrame:
    # ``function`` of each text's bytes and the ranges to remove.
    docs = docs.withColumn("row", _row(docs))
    # Equal rows share a key and list the same starts, each of which counts once.
    found = repeated_strings(docs.select("row", "text"), length).groupBy("row").agg(
        F.collect_set(F.struct("start", "n")).alias("spans")
    )

    @F.pandas_udf(kind)
    def work(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, own in zip(map(_unpack, packed), spans):
            runs = []
            if own is not None and len(own):
                runs = covered_runs(np.array([s["start"] for s in own]), np.array([s["n"] for s in own]), length)
            out.append(function(data, runs))
        return pd.DataFrame(out, columns=[part.split()[0] for part in kind.split(", ")])

    packed = docs.select("row", *keep, _packed(F.col("text")).alias("packed"))
    return packed.join(found.hint("shuffle_hash"), "row", "left").select(*keep, work("packed", "spans").alias("found"))


def _rest(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    parts, at = [], 0
    for start, end in runs:
        parts.append(data[at:start])
        at = end
    return b"".join([*parts, data[at:]])


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing every repeated string of ``length`` bytes leaves of each text.

    A byte goes if any string that covers it also starts elsewhere, in the same
    text or another. Strings never reach across texts. Returned: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` of
    the bytes left. Null texts count as empty; equal rows repeat each other.
    """
    def report(data: bytes, runs: list[tuple[int, int]]) -> tuple:
        kept = _rest(data, runs)
        return len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()

    kind = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _apply(docs, length, report, kind, ["doc_id"]).select("doc_id", "found.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and the ``text`` left; characters that a removal cuts in half go with it."""
    rest = lambda data, runs: (_rest(data, runs).decode(errors="ignore"),)
    return _apply(docs, length, rest, "text string", ["doc_id"]).select("doc_id", "found.text")


def repeated_strings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without strings of 200 bytes that the corpus holds again."""
    return removal_report(read_documents(spark, tables_dir))
