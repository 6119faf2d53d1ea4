"""Scoring toxic texts by their nearest labelled examples.

The terms worth comparing are those that labelled toxic texts hold far more often
than others do; their frequencies are counted over every labelled text. A bounded
number of labelled texts, as TF-IDF vectors over these terms, form an inverted
index in blocks that keep the largest weight of each term. A text is compared
block by block, best possible score first, until no block left can hold a nearer
example, so its nearest examples by cosine are exact. They vote by their
closeness, and votes on held-back labelled texts calibrate the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.tables import read_documents, written

TERM = "[^\\W_]+"
# Letters of a word that stand for its inflected forms.
STEM = 4
# Terms in the vocabulary, labelled texts in the index, and labelled texts for the calibration.
MAX_TERMS = 4096
MAX_EXAMPLES = 8192
MAX_CALIBRATION = 16384
NEIGHBOURS = 25
BLOCK = 64
TOXIC_FROM = 0.3

_TERM = re.compile(TERM)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over a vocabulary, in blocks, with the calibration of their votes."""

    terms: dict[str, int]
    idf: np.ndarray
    examples: np.ndarray  # one row per example
    labels: np.ndarray
    ids: np.ndarray
    steps: np.ndarray  # votes at which the calibrated score rises
    levels: np.ndarray  # the score from each step on
    base: float  # the score of a text without any of the terms

    def __post_init__(self):
        edges = np.arange(0, len(self.examples), BLOCK)
        self.tops = np.maximum.reduceat(self.examples, edges, axis=0) if len(edges) else self.examples

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The text's terms in the vocabulary and their weights, of length 1 together."""
        known = sorted(self.terms[t] for t in counts if t in self.terms)
        names = {self.terms[t]: n for t, n in counts.items() if t in self.terms}
        weights = np.array([1 + np.log(names[i]) for i in known]) * self.idf[known] if known else np.zeros(0)
        return np.array(known, int), weights / np.linalg.norm(weights) if known else weights

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine (ties: first in the index) and those cosines."""
        most = self.tops[:, terms] @ weights
        found, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-most, kind="stable"):
            if most[block] <= 0 or len(found) == k and most[block] < cosines[-1] - 1e-12:
                break
            start = block * BLOCK
            near = self.examples[start : start + BLOCK][:, terms] @ weights
            found = np.concatenate([found, start + np.flatnonzero(near > 0)])
            cosines = np.concatenate([cosines, near[near > 0]])
            order = np.lexsort((found, -np.round(cosines, 12)))[:k]
            found, cosines = found[order], cosines[order]
        return found, cosines

    def votes(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, each counted by its cosine, less when all are far."""
        return float((cosines * self.labels[found]).sum() / (cosines.sum() + 0.25))

    def score(self, votes: float) -> float:
        """The calibrated score of a vote."""
        at = int(np.searchsorted(self.steps, votes, side="right")) - 1
        return float(self.levels[max(at, 0)]) if len(self.levels) else self.base


def rising_levels(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of 0/1 labels on votes: where each level starts, and the levels."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for vote, label in zip(votes[order], labels[order]):
        if pools and pools[-1][0] == vote:
            pools[-1][1] += label
            pools[-1][2] += 1
        else:
            pools.append([vote, label, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            _, label_sum, n = pools.pop()
            pools[-1][1] += label_sum
            pools[-1][2] += n
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def text_terms(text: str | None, known: dict[str, int] | None = None) -> Counter:
    """Words of a text in lower case and their first letters, which inflected forms share, with counts.

    With ``known``, only terms in it.
    """
    counts: Counter = Counter()
    for word, n in Counter(_TERM.findall((text or "").lower())).items():
        if known is None or word in known:
            counts[word] += n
        if len(word) > STEM and (known is None or word[:STEM] + "*" in known):
            counts[word[:STEM] + "*"] += n
    return counts


def train_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Build the index from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows with a null label or text are left out; of several labels of a document
    the largest counts. Without toxic examples every score is 0.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text").join(marked.hint("shuffle_hash"), "doc_id")

    @F.pandas_udf("array<string>")
    def terms_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([list(text_terms(t)) for t in batch])

    texts = written(texts.select("doc_id", "toxic", "text"), "labelled")
    per_class = {bool(r.toxic): r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = per_class.get(True, 0), per_class.get(False, 0)
    empty = ExampleIndex({}, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0), 0.0)
    if not toxic or not clean:
        return empty
    # Terms that few toxic texts hold say nothing; the others are few enough for one table.
    held = lambda rows: rows.select(F.explode(terms_of("text")).alias("term")).groupBy("term").count()
    candidates = held(texts.where("toxic = 1")).where(F.col("count") >= max(3, toxic // 500))
    candidates = written(candidates.withColumnRenamed("count", "in_toxic"), "terms")
    clean_counts = held(texts.where("toxic = 0")).withColumnRenamed("count", "in_clean")
    share_toxic, share_clean = (F.col("in_toxic") + 0.5) / (toxic + 1), (F.col("in_clean") + 0.5) / (clean + 1)
    counted = candidates.join(clean_counts, "term", "left").fillna(0, ["in_clean"])
    gain = (share_toxic - share_clean) / F.sqrt(share_toxic * (1 - share_toxic) / toxic + share_clean * (1 - share_clean) / clean)
    telling = counted.where((share_toxic > 2 * share_clean) & (gain > 4)).orderBy(gain.desc(), "term").limit(MAX_TERMS).toPandas()
    if telling.empty:
        return empty
    terms = {t: i for i, t in enumerate(telling.term)}
    idf = np.log((1 + toxic + clean) / (1 + telling.in_toxic + telling.in_clean)).to_numpy(float) + 1

    @F.pandas_udf("map<string,int>")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([dict(text_terms(t, terms)) for t in batch])

    drawn = texts.withColumn("draw", F.xxhash64("doc_id"))
    # Calibration on a plain draw; the index on others, as many toxic texts as clean ones.
    spare = F.pmod(F.col("draw"), F.lit(3)) == 0
    parts = [
        drawn.where(spare).select("doc_id", "toxic", "draw", known("text").alias("terms")).orderBy("draw").limit(MAX_CALIBRATION),
        *[
            drawn.where(~spare & (F.col("toxic") == t)).select("doc_id", "toxic", "draw", known("text").alias("terms"))
            .where(F.size("terms") > 0).orderBy("draw").limit(MAX_EXAMPLES // 2) for t in (0, 1)
        ],
    ]
    calibration, clean_rows, toxic_rows = [p.toPandas() for p in parts]
    examples = pd.concat([clean_rows, toxic_rows]).reset_index(drop=True)
    index = ExampleIndex(terms, idf, np.zeros((0, len(terms))), np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0), 0.0)
    matrix = np.zeros((len(examples), len(terms)), np.float32)
    for i, counts in enumerate(examples.terms):
        at, weights = index.vector(dict(counts))
        matrix[i, at] = weights
    # Examples with the same leading term lie together, which keeps most blocks out of a search.
    order = np.lexsort((matrix.sum(axis=1), matrix.argmax(axis=1))) if len(matrix) else np.zeros(0, int)
    index = ExampleIndex(
        terms, idf, matrix[order], examples.toxic.to_numpy(float)[order], examples.doc_id.to_numpy()[order],
        np.zeros(0), np.zeros(0), 0.0,
    )
    votes, known_label = [], []
    without = []
    for counts, label in zip(calibration.terms, calibration.toxic):
        at, weights = index.vector(dict(counts))
        if len(at):
            votes.append(index.votes(*index.nearest(at, weights)))
            known_label.append(float(label))
        else:
            without.append(float(label))
    index.steps, index.levels = rising_levels(np.array(votes), np.array(known_label))
    index.base = float(np.mean(without)) if without else 0.0
    return index


def toxicity(text: Column, index: ExampleIndex) -> Column:
    """Struct of a text's ``score`` (0 to 1) and ``evidence``, the ids of its nearest toxic examples."""

    @F.pandas_udf("score double, evidence array<bigint>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                counts = text_terms(text, index.terms)
                if not counts:
                    rows.append((index.base, []))
                    continue
                found, cosines = index.nearest(*index.vector(counts))
                toxic = found[index.labels[found] > 0][:3]
                rows.append((index.score(index.votes(found, cosines)), index.ids[toxic].tolist()))
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return judge(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    index = train_examples(docs, labels.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", toxicity(F.col("text"), index).alias("t"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("t.score").alias("score"),
        (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), F.col("t.evidence").alias("evidence"),
    )
