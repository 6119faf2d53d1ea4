"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Fixed rules find what is written in the usual form. Beyond them, generators with
high recall propose spans that look alike (numbers without their prefix, obscured
addresses), which may overlap. Boosted trees score each from its format and
context. They learn from a bounded sample: what the rules find, rewritten in place
into forms that the rules miss, against proposals that nothing speaks for.
Thresholds calibrated on held out examples select the proposals to redact as well.
What the rules find always stays.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.tables import read_documents

KINDS = ("email", "ip", "card", "phone")
# Examples that the trees are trained and calibrated on, and the precision that thresholds must reach.
SAMPLE = 20_000
PRECISION = 0.98

_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9(][0-9().\x20-]{5,38}[0-9]")
_OBSCURED = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63})+", re.I
)
_CUE = re.compile(r"(?:mail|phone|\b(?:tel|call|fax|card|visa|iban|ip|address|contact))\W*\Z", re.I)
# By kind, ways to write personal data that the rules miss.
_DISGUISES = (
    (
        lambda s: s.replace("@", " (at) ").replace(".", " (dot) "), lambda s: s.replace("@", " [at] ").replace(".", " [dot] "),
        lambda s: s.replace("@", "(at)"), lambda s: s.replace("@", " @ "),
    ),
    (lambda s: s.replace(".", " . "), lambda s: s.replace(".", ". ")),
    (lambda s: ".".join(re.findall("[0-9]{1,4}", s)), lambda s: "  ".join(re.findall("[0-9]{1,4}", s))),
    (lambda s: s[1:], lambda s: "00" + s[1:]),
)


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    # Each address has exactly one @, so it is enough to look around those.
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        # The address may start right after the last one ended.
        start = at
        while start > done and _LOCAL.match(text, start - 1, start):
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            spans.append((start, done))
        at = text.find("@", at + 1)
    return spans


def _valid_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """What the fixed rules find: kind number, start and end, by kind and start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if _valid_ip(m[0])]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Spans that may be personal data, generously: kind number, start and end; they may overlap."""
    found = [(0, *m.span()) for m in _OBSCURED.finditer(text)] if re.search(r"@|[(\[]at[)\]]", text, re.I) else []
    for m in _NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        if m[0].count(".") == 3:
            found.append((1, *m.span()))
        if 13 <= digits <= 19:
            found.append((2, *m.span()))
        if 7 <= digits <= 15:
            found.append((3, *m.span()))
    return found


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of a proposed span, as numbers."""
    span, groups = text[start:end], re.findall("[0-9]+", text[start:end])
    digits = "".join(groups)
    before, after = text[max(0, start - 16) : start], text[end : end + 1]
    return [
        kind, len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("@"),
        sum(map(str.isalpha, span)), float(bool(digits) and luhn(digits)), float(before[-1:].isalnum()),
        float(after.isalnum()), float(bool(_CUE.search(before))), float(before[-1:] in ("=", '"', ":", "#", "$")),
    ]


def disguised(text: str, kind: int, start: int, end: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The surroundings of a span that the rules found, with it in another form, and the proposals of its kind there."""
    forms, span = _DISGUISES[kind], text[start:end]
    form = forms[zlib.crc32(span.encode()) % len(forms)](span)
    before = text[max(0, start - 64) : start]
    changed = before + form + text[end : end + 64]
    own = (kind, len(before), len(before) + len(form))
    sure = rule_spans(changed)
    return changed, [
        p for p in proposals(changed) if p[0] == kind and _overlap(p, own) and not any(_overlap(p, s) for s in sure)
    ]


def examples(text: str) -> list[tuple[list[float], float]]:
    """Features and labels to learn from: disguised personal data (1), and proposals without a contact word before them (0)."""
    sure = rule_spans(text)
    found = []
    for span in sure:
        changed, own = disguised(text, *span)
        found += [(features(changed, *p), 1.0) for p in own]
    for p in proposals(text):
        if not any(_overlap(p, s) for s in sure) and not _CUE.search(text[max(0, p[1] - 16) : p[1]]):
            found.append((features(text, *p), 0.0))
    return found


@dataclass
class SpanModel:
    """Boosted trees as nested tuples with their weights, and the score each kind has to reach."""

    trees: list
    weights: list[float]
    thresholds: dict[int, float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row of features is personal data."""
        margin = np.zeros(len(rows))
        for tree, weight in zip(self.trees, self.weights):
            margin += weight * _predict(tree, rows)
        return 1 / (1 + np.exp(-2 * margin))


def _predict(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, _predict(low, rows), _predict(high, rows))


def _parse(lines: Iterator[str]):
    # A tree as Spark prints it: "If (feature 3 <= 0.5)", its branch, "Else ...", its branch, or "Predict: x".
    line = next(lines).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    _, feature, _, limit = line[line.index("(") + 1 : -1].split()
    low = _parse(lines)
    next(lines)
    return int(feature), float(limit), low, _parse(lines)


def _overlap(a: tuple, b: tuple) -> bool:
    return a[1] < b[2] and b[1] < a[2]


def train_span_model(docs: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> SpanModel | None:
    """Train on the ``examples`` in ``docs``.

    At most ``sample`` of them are used, chosen by a hash. With too few of
    either class there is nothing to learn and the result is None.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    @F.pandas_udf("array<struct<x:array<double>,label:double>>")
    def proposed(texts: pd.Series) -> pd.Series:
        return pd.Series([examples(text) for text in texts])

    rows = docs.where(F.col("text").rlike("[0-9@]|[(\\[]at[)\\]]")).select("doc_id", F.inline(proposed("text")))
    rows = rows.orderBy(F.xxhash64("doc_id", "x"), "x").limit(sample).select("x", "label").toPandas()
    if min((rows.label == 0).sum(), (rows.label == 1).sum()) < 20:
        return None
    held = np.arange(len(rows)) % 4 == 0
    training = docs.sparkSession.createDataFrame(rows[~held]).repartition(1)
    training = training.select(array_to_vector("x").alias("features"), "label")
    fitted = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(training)
    trees = [_parse(iter(t.toDebugString.strip().split("\n")[1:])) for t in fitted.trees]
    model = SpanModel(trees, list(fitted.treeWeights), {})
    x, y = np.array(rows.x[held].tolist()), rows.label[held].to_numpy()
    scores = model.scores(x)
    for kind in range(len(KINDS)):
        own = x[:, 0] == kind
        order = np.argsort(-scores[own], kind="stable")
        ranked, right = scores[own][order], np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        last = np.append(ranked[1:] < ranked[:-1], True) if own.any() else np.array([], bool)
        good = np.flatnonzero(last & (right >= precision))
        if len(good) and good[-1] >= 20:
            model.thresholds[kind] = max(0.5, float(ranked[good[-1]]))
    return model


def _added(texts: list[str], sure: list[list], model: SpanModel | None) -> list[list]:
    """For each text, the proposals that the model selects: not overlapping each other or a rule's span."""
    chosen: list[list] = [[] for _ in texts]
    if model is None or not model.thresholds:
        return chosen
    rows = [
        (i, p) for i, text in enumerate(texts) for p in proposals(text)
        if p[0] in model.thresholds and not any(_overlap(p, s) for s in sure[i])
    ]
    if not rows:
        return chosen
    scores = model.scores(np.array([features(texts[i], *p) for i, p in rows], float))
    for score, (i, p) in sorted(zip(scores.tolist(), rows), key=lambda r: (-r[0], r[1])):
        if score >= model.thresholds[p[0]] and not any(_overlap(p, q) for q in chosen[i]):
            chosen[i].append(p)
    return chosen


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


_FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def personal_data(text: Column, model: SpanModel | None) -> Column:
    """Struct of what a text holds: counts and digest of the rules' spans, and all spans.

    Spans are written ``kind:start:end`` in code points, end exclusive, by kind
    and start, joined by commas. Null and empty texts hold none.
    """

    @F.pandas_udf(_FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _FOUND.split(", ")]
        for batch in batches:
            texts = [t or "" for t in batch]
            sure = [rule_spans(t) for t in texts]
            rows = []
            for own, more in zip(sure, _added(texts, sure, model)):
                counts = [sum(s[0] == k for s in own) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_listed(own).encode()).hexdigest(), _listed(own + more)))
            yield pd.DataFrame(rows, columns=names)

    return find(text)


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; columns as in ``docs``.

    ``model`` is trained on ``docs`` when not given. ``n_chars``, where there is
    one, follows the text.
    """
    model = model or train_span_model(docs)

    @F.pandas_udf("string")
    def cover(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            sure = [rule_spans(t) for t in texts]
            out = []
            for given, text, own, more in zip(batch, texts, sure, _added(texts, sure, model)):
                parts, at = [], 0
                for kind, start, end in sorted(own + more, key=lambda s: (s[1], -s[2])):
                    if end > at:
                        parts += [text[at:start], f"<{KINDS[kind].upper()}>"] if start >= at else []
                        at = end
                out.append("".join([*parts, text[at:]]) if parts else given)
            yield pd.Series(out, dtype=object)

    covered = docs.withColumn("text", cover(F.col("text")))
    if "n_chars" in docs.columns:
        same = docs.schema["n_chars"].dataType
        covered = covered.withColumn("n_chars", F.coalesce(F.length("text").cast(same), F.col("n_chars")))
    return covered


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_documents(spark, tables_dir)
    return docs.select("doc_id", personal_data(F.col("text"), train_span_model(docs)).alias("found")).select("doc_id", "found.*")
