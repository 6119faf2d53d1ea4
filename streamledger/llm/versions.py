"""Fingerprints of documents that tell how much two versions share, and which paragraphs differ.

A text is a set of paragraph digests: of its lines, or, when versions with few
lines are compared, of its sentences. Its fingerprint is an invertible Bloom lookup sketch: each digest is added
to one cell in each of three rows, and a cell keeps a count and the XOR of its
digests. Subtracting the sketches of two versions cancels what they share. A cell
left with a single digest gives it away, taking it out of its other cells frees
more, and so the differing digests come out one by one. If cells remain when that
ends, the sketch was too small, and the versions are compared again with a larger
one, at last digest by digest. Sketches of long texts consist of blocks that a digest's hash chooses, so
the work grows with the length of the text.

Everything here is built-in functions of Spark, evaluated within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_END = "\\n"
SENTENCE_END = "\\n|(?<=[.!?])\\x20+"
# Versions of which neither has more lines are compared by sentence.
FEW_LINES = 8
ROWS = 3
# Cells per row: in the printed fingerprint, and in a block at the first and later comparisons.
PRINTED_WIDTH = 3
WIDTHS = (4, 8, 32, 256)
# Digests of both versions per block, on average.
PER_BLOCK = 4


def paragraph_digests(text: Column, end: str = LINE_END) -> Column:
    """The set of a text's paragraph digests; empty for null and empty texts."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), end), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _bits(digest: Column, part: int, n: Column | int) -> Column:
    # A number below ``n`` from the digest; each part reads other bits.
    return F.pmod(F.shiftrightunsigned(digest, 12 * part), F.lit(n) if isinstance(n, int) else n).cast("int")


def fingerprint(digests: Column, width: int = PRINTED_WIDTH) -> Column:
    """A text's sketch as a string: its number of digests, then count and XOR of each cell in hex."""

    def cell(row: int, at: int) -> Column:
        own = F.filter(digests, lambda d: _bits(d, row, width) == at)
        keys = F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))
        return F.concat(F.size(own).cast("string"), F.lit("."), F.lower(F.hex(keys)))

    return F.concat_ws("-", F.size(digests).cast("string"), *[cell(r, i) for r in range(ROWS) for i in range(width)])


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def _let(value: Column, body) -> Column:
    # Evaluates ``value`` once for every use of it in ``body``.
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _subtracted(signed: Column, width: int) -> Column:
    # The cells of one block: digests of the first version count 1, those of the second -1.
    zero = F.lit(0).cast("long")
    nothing = F.struct(F.lit(0).alias("n"), zero.alias("keys"), zero.alias("checks"))
    placed = F.transform(signed, lambda s: F.struct(
        s["d"].alias("d"), s["sign"].alias("sign"), _check(s["d"]).alias("check"),
        *[(_bits(s["d"], r, width) + r * width).alias(f"p{r}") for r in range(ROWS)],
    ))

    def cells(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(ROWS * width - 1)), lambda at: F.aggregate(
            F.filter(items, lambda s: (s["p0"] == at) | (s["p1"] == at) | (s["p2"] == at)), nothing,
            lambda c, s: F.struct(
                (c["n"] + s["sign"]).alias("n"), c["keys"].bitwiseXOR(s["d"]).alias("keys"),
                c["checks"].bitwiseXOR(s["check"]).alias("checks"),
            )))

    return _let(placed, cells)


def _peeled(cells: Column, width: int) -> Column:
    """Number of digests recovered from subtracted cells; null if some stay hidden."""
    size = ROWS * width

    def without(state: Column, one: Column) -> Column:
        def free(gone: Column) -> Column:
            rest = F.transform(state["cells"], lambda c, j: F.when(
                (gone["p0"] == j) | (gone["p1"] == j) | (gone["p2"] == j),
                F.struct(
                    (c["n"] - gone["n"]).alias("n"), c["keys"].bitwiseXOR(gone["keys"]).alias("keys"),
                    c["checks"].bitwiseXOR(gone["checks"]).alias("checks"),
                ),
            ).otherwise(c))
            return F.struct(rest.alias("cells"), (state["found"] + 1).alias("found"))

        places = [(_bits(one["keys"], r, width) + r * width).alias(f"p{r}") for r in range(ROWS)]
        return _let(F.struct(one["n"].alias("n"), one["keys"].alias("keys"), one["checks"].alias("checks"), *places), free)

    def step(state: Column, i: Column) -> Column:
        one = F.get(state["cells"], i % size)
        # A count of one may also come from several digests; the check hash tells.
        return F.when((F.abs(one["n"]) == 1) & (_check(one["keys"]) == one["checks"]), without(state, one)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(4 * size - 1)), start, step, lambda s: F.when(
        F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0)), s["found"]
    ))


def _counted(signed: Column) -> Column:
    """Number of digests in a block that only one version has, by comparing the sets."""
    side = lambda n: F.transform(F.filter(signed, lambda s: s["sign"] == n), lambda s: s["d"])
    return F.size(F.array_except(side(1), side(-1))) + F.size(F.array_except(side(-1), side(1)))


def _blocks(signed: Column) -> Column:
    # Digests split by hash into about one block per PER_BLOCK of them, in two steps.
    sides = F.ceil(F.sqrt(F.size(signed) / PER_BLOCK)).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1)
    split = lambda items, part, n: F.transform(numbers(n), lambda i: F.filter(items, lambda s: _bits(s["d"], part, n) == i))
    return F.flatten(F.transform(split(signed, 3, sides), lambda group: split(group, 4, sides)))


def differing_digests(first: Column, second: Column) -> Column:
    """How many digests only one of two versions has, recovered from their subtracted sketches."""
    sign = lambda digests, n: F.transform(digests, lambda d: F.struct(d.alias("d"), F.lit(n).alias("sign")))
    signed = F.concat(sign(first, 1), sign(second, -1))
    # Each width is tried only where the one before it left digests hidden. Digests that agree in all the bits
    # that choose cells stay hidden at any width; such a block is counted digest by digest.
    recovered = lambda block: F.coalesce(*[_peeled(_subtracted(block, w), w) for w in WIDTHS], _counted(block))
    return F.aggregate(_let(signed, lambda s: _blocks(s)), F.lit(0), lambda total, block: total + recovered(block))


def likeness(first: Column, second: Column) -> Column:
    """Share (0 to 1) of the paragraphs of two texts that both hold; 1 for two empty ones."""

    def shared(sets: Column) -> Column:
        total = F.size(sets["a"]) + F.size(sets["b"])
        return F.when(total == 0, F.lit(1.0)).otherwise(1 - differing_digests(sets["a"], sets["b"]) / total)

    def both(end: str) -> Column:
        return F.struct(paragraph_digests(first, end).alias("a"), paragraph_digests(second, end).alias("b"))

    lines = lambda text: F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    few = F.coalesce(F.greatest(lines(first), lines(second)), F.lit(0)) < FEW_LINES
    return _let(F.when(few, both(SENTENCE_END)).otherwise(both(LINE_END)), shared)


def compare_versions(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add fingerprints and likenesses to rows that hold several versions of a text.

    ``others`` maps a name to the column of another version. Added: ``fingerprint``
    of ``text``, and for each name ``<name>_fingerprint`` and ``near_<name>``, its
    likeness to ``text``. Null texts count as empty.
    """
    out = {"fingerprint": _let(paragraph_digests(F.col(text)), lambda d: fingerprint(d))}
    for name, column in others.items():
        out[f"{name}_fingerprint"] = _let(paragraph_digests(F.col(column)), lambda d: fingerprint(d))
        out[f"near_{name}"] = likeness(F.col(text), F.col(column))
    return docs.withColumns(out)
