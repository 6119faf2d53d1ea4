"""Packing examples into training sequences under several limits at once.

A sequence holds at most so many tokens, so many segments and so many tokens that
bear loss. Examples longer than a sequence are cut into full sequences and a
rest. Each sequence is then filled by the dot-product rule: of the pieces that
still fit, it takes the one whose needs point most in the direction of the room
left, so that no limit runs out long before the others. Pieces are packed in
groups of a few thousand by a hash, which keeps tasks small at any corpus size
and costs one part-filled sequence per group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm import tokens
from streamledger.llm.tables import read_documents, written

MAX_TOKENS = 2048
MAX_SEGMENTS = 256
# Pieces packed together.
GROUP = 8192
END_OF_TEXT = 1

_CUTS = "array<struct<start:bigint,length:bigint,loss_tokens:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def _cut(ids: bytes, masked: int, size: int) -> list[tuple]:
    """Pieces of at most ``size`` ids; the first ``masked`` ids of the document bear no loss."""
    n = len(ids) // 4
    cuts = []
    for start in range(0, n, size):
        length = min(size, n - start)
        loss = min(length, max(0, start + length - masked))
        cuts.append((start, length, loss, zlib.crc32(ids[4 * start : 4 * (start + length)]), n))
    return cuts


def cut_documents(
    docs: DataFrame, path: str | None = None, prompt: str | None = None, max_tokens: int = MAX_TOKENS,
    remembered: int = tokens.REMEMBERED,
) -> DataFrame:
    """Encode each text, end it with the end-of-text id and cut it into pieces.

    One row per piece: ``doc_id``, ``start``, ``length``, ``loss_tokens``,
    ``ids_crc32`` and ``doc_tokens``. ``prompt`` names a column with the text that
    comes before the answer in instruction data; its tokens bear no loss. Null
    texts are empty and give one piece with the end-of-text id alone. Each worker
    keeps the ids of so many words ``remembered``.
    """
    path = tokens.tokenizer_path(path)
    end = END_OF_TEXT.to_bytes(4, "little")

    @F.pandas_udf(_CUTS)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        pieces = tokens.piece_ids(path, remembered)
        for prompts, texts in batches:
            out = []
            for before, text in zip(prompts, texts):
                head = tokens.encode(before, pieces)
                out.append(_cut(head + tokens.encode(text, pieces) + end, len(head) // 4, max_tokens))
            yield pd.Series(out)

    before = F.col(f"`{prompt}`") if prompt else F.lit(None)
    return docs.select("doc_id", F.inline(cut(before.cast("string"), F.col("text"))))


def fill_sequences(needs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place in it for each piece; ``needs`` holds shares (0 to 1) of each limit.

    A piece that exceeds a limit alone gets a sequence of its own.
    """
    n = len(needs)
    sequence, place = np.full(n, -1), np.zeros(n, np.int64)
    alone = (needs >= 1 - 1e-12).any(axis=1)
    sequence[alone] = np.arange(alone.sum())
    current, left = int(alone.sum()), np.flatnonzero(~alone)
    # Largest first, so that pieces with equal scores leave the small ones for the gaps.
    left = left[np.argsort(-needs[left].sum(axis=1), kind="stable")]
    while len(left):
        room, at = np.ones(needs.shape[1]), 0
        rows, open_ = needs[left], np.ones(len(left), bool)
        while True:
            fits = open_ & (rows <= room + 1e-12).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, rows @ room, -1.0)))
            sequence[left[best]], place[left[best]] = current, at
            open_[best], room, at = False, room - rows[best], at + 1
        left, current = left[open_], current + 1
    return sequence, place


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
                max_loss_tokens: int = MAX_TOKENS, group: int = GROUP) -> DataFrame:
    """Place each piece in a sequence: adds ``sequence_id`` and ``offset``, the ids before it there.

    ``pieces`` has ``doc_id``, ``start``, ``length`` (at most ``max_tokens``) and
    ``loss_tokens``. An empty table gives an empty result.
    """
    groups = max(1, round(pieces.count() / group))
    columns = pieces.columns

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "length", "ids_crc32"], kind="stable").reset_index(drop=True)
        limits = [rows.length / max_tokens, np.full(len(rows), 1 / max_segments), rows.loss_tokens / max_loss_tokens]
        sequence, place = fill_sequences(np.column_stack(limits).astype(float))
        rows = rows.assign(_sequence=sequence, _place=place).sort_values(["_sequence", "_place"])
        rows["offset"] = rows.groupby("_sequence").length.cumsum() - rows.length
        rows["sequence_id"] = rows._group.astype("int64") * (1 << 32) + rows._sequence
        return rows[[*columns, "sequence_id", "offset"]]

    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandas(pack, f"{shape}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, path: str | None = None, remembered: int = tokens.REMEMBERED) -> DataFrame:
    """Pack whole documents into sequences; one row per piece. See ``cut_documents``."""
    return pack_pieces(written(cut_documents(docs, path, remembered=remembered), "pieces"))


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_documents(spark, tables_dir))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
