"""Corpus jobs against plain-Python versions and worked cases, on made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamledger.llm import (
    components, lengths, mixing, packing, personal_data, quality, repeats, simhash, tokens, toxicity, versions,
)
from tests.llm.rows import sentence, table, text


def test_mix_meets_targets(spark):
    sources = {i: ["a", "b", "c", None][min(i % 7, 3)] for i in range(300)}
    plan = mixing.mix_plan(table(spark, {i: sentence(i, 5 + i % 40) for i in range(300)}, sources)).toPandas()
    sizes = plan.groupby("source", dropna=False)["size"].sum()
    total, weights = sizes.sum(), {"a": 5, "b": 2, "c": 1, None: 5}
    assert plan["size"].sum() == total and (plan.taken <= 3 * plan["size"]).all()
    for source, rows in plan.groupby("source", dropna=False):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 1
        share = total * weights[source if isinstance(source, str) else None] / 13
        assert rows.target.iloc[0] == pytest.approx(min(share, 3 * rows["size"].sum()), rel=0.35)
    assert plan.drop_duplicates("source").target.sum() == pytest.approx(total)


def test_training_order_leads_with_heavy_sources(spark):
    docs = table(spark, {i: sentence(i, 20) for i in range(400)}, {i: "abc"[i % 3] for i in range(400)})
    order = [r.source for r in mixing.training_order(docs).collect()]
    half = len(order) // 2
    assert order[:half].count("a") > order[half:].count("a") and order[:half].count("c") < order[half:].count("c")


def _same_groups(codes, bits):
    group = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("dense", [2048, 4])
def test_near_links_lose_no_group(spark, dense):
    draw = random.Random(1)
    centres = [draw.getrandbits(63) for _ in range(12)]
    codes = sorted({c ^ sum(1 << draw.randrange(63) for _ in range(draw.randrange(4))) & (2**63 - 1) for c in centres for _ in range(12)})
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "code long"), 3, dense)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {c: found.get(c, c) for c in codes} == _same_groups(codes, 3)


def test_copies_share_a_component(spark):
    docs = table(spark, {3: text(1), 5: text(1), 4: text(2), 9: text(1), 7: None, 8: ""})
    found = {r.doc_id: r.component_id for r in simhash.near_copies(docs).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 4: 4, 7: 7, 8: 7}
    assert sorted(r.doc_id for r in simhash.without_near_copies(docs).collect()) == [3, 4, 7]


def test_documents_without_an_own_id_stay(spark):
    texts = [(None, text(1)), (None, text(2)), (None, text(1)), (5, text(3)), (5, text(4)), (6, text(4)), (5, text(3)), (None, text(3))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.without_near_copies(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4))}


def test_toxic_texts_score_higher_on_held_out_rows(spark):
    # "zugwort" and its forms are made-up insults.
    texts = {i: text(i, 3) + (f" zugwort{'en' * (i % 3)} {sentence(i)}" if i % 5 == 0 else "") for i in range(600)}
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    index = toxicity.train_examples(docs, labels)
    scores = {r.doc_id: r.t.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), index).alias("t")).collect()}
    assert min(scores[i] for i in range(400, 600) if i % 5 == 0) > 0.5 > max(scores[i] for i in range(400, 600) if i % 5)


def test_block_search_finds_the_exact_neighbours():
    draw = np.random.default_rng(1)
    examples = draw.random((500, 30)) * (draw.random((500, 30)) < 0.2)
    examples /= np.maximum(np.linalg.norm(examples, axis=1, keepdims=True), 1e-9)
    none = np.zeros(0)
    index = toxicity.ExampleIndex({str(i): i for i in range(30)}, np.ones(30), examples, np.ones(500), np.arange(500), none, none, 0.0)
    for _ in range(50):
        at = np.sort(draw.choice(30, 5, replace=False))
        weights = draw.random(5)
        cosines = np.sort(examples[:, at] @ weights)[::-1][:25]
        assert np.allclose(index.nearest(at, weights)[1], cosines[cosines > 0])


def _words(seed, n):
    return sentence(seed, n).rstrip(".").split()


def test_recovered_paragraphs_match_sets(spark):
    pairs = {i: (text(i, 1 + i % 12), text(i, i % 7) + "\n" + text(i + 50, i % 5)) for i in range(60)}
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in pairs.items()], "i long, a string, b string")
    for r in versions.compare_versions(rows, "a", {"b": "b"}).collect():
        few = max(r.a.count("\n"), r.b.count("\n")) < versions.FEW_LINES
        a, b = [set(re.split(r"\n|(?<=[.!?]) +" if few else r"\n", t)) - {""} for t in (r.a, r.b)]
        assert r.near_b == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)))
        lines = [set(t.split("\n")) - {""} for t in (r.a, r.b)]
        assert (r.fingerprint == r.b_fingerprint) == (lines[0] == lines[1])


def test_digests_in_the_same_cells_are_counted(spark):
    # Made-up digests that agree in all bits that choose a cell or block.
    rows = spark.createDataFrame([([7, 7 + (1 << 62), 9], [9]), ([7], [7 + (1 << 62), 9]), ([7], [7])], "a array<long>, b array<long>")
    found = rows.select(versions.differing_digests(F.col("a"), F.col("b")).alias("n")).collect()
    assert [r.n for r in found] == [2, 3, 0]


def _rules(t):
    # The fixed rules as plain patterns.
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", t) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    cards = [m for m in re.finditer(r"[0-9]([ -]?[0-9])+", t) if 16 <= len(digits(m)) <= 19]
    found += [("card", *m.span()) for m in cards if personal_data.luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", t) if 8 <= len(digits(m)) <= 15]
    return ",".join(f"{k}:{a}:{b}" for k, a, b in found)


def test_rules_match_plain_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        t = "".join(draw.choice("aB1.@-_% 0+9(4") for _ in range(draw.randint(0, 40)))
        assert personal_data._listed(personal_data.rule_spans(t)) == _rules(t), t


def test_redaction(spark):
    # The address, number and card are made up.
    docs = table(spark, {1: "mail ana@example.com or +1 (555) 010-9999, card 4111 1111 1111 1111.", 2: "nothing here"})
    found = {r.doc_id: (r.text, r.n_chars) for r in personal_data.redact(docs).collect()}
    assert found[1][0] == "mail <EMAIL> or <PHONE>, card <CARD>." and found[2] == ("nothing here", 12)


def test_disguised_personal_data_is_found(spark):
    # All names, addresses and numbers are made up.
    draw = random.Random(3)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    person = lambda: sentence(draw.randrange(10**6), 1)[:-1]

    def contact(at, dot, plus):
        name, host, phone = person(), person(), f"1 (555) {number(3)}-{number(4)}"
        return f"{sentence(draw.randrange(10**6))} mail {name}{at}{host}{dot}org or call {plus}{phone} today", (name + at, phone)

    forms = ("@", ".", "+"), (" (at) ", " (dot) ", "")
    mixed = {i: contact(*forms[i % 2])[0] + f". In {number(4)} we sold {number(8)} of part {number(9)}" for i in range(600)}
    model = personal_data.train_span_model(table(spark, mixed))
    hidden = {i: contact(*forms[1]) for i in range(100)}
    redacted = personal_data.redact(table(spark, {i: t for i, (t, _) in hidden.items()}), model).collect()
    left = [sum(secrets in r.text for r in redacted for secrets in [hidden[r.doc_id][1][k]]) for k in (0, 1)]
    assert max(left) <= 10, left
    harmless = {i: f"In {number(4)} we sold {number(8)} of part {number(9)}" for i in range(100)}
    assert sum(r.text != harmless[r.doc_id] for r in personal_data.redact(table(spark, harmless), model).collect()) <= 5


def test_piecewise_ids_equal_whole_texts():
    pieces = tokens.piece_ids(tokens.tokenizer_path())
    odd = "Don't STOP'S İstanbul ΟΔΟΣ éte café. <|endoftext|> a\x1cb \x85 ½ 12a ''s 'll.. naïve, 漢字。 \U0001f642."
    for t in [odd, "", " \n ", *[text(i) for i in range(20)]]:
        ids = pieces.tokenizer.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(t, pieces), "<u4").tolist() == ids


def test_packing_round_trip(spark):
    texts = {i: text(i, 1 + 7 * i % 90) for i in range(80)} | {200: None}
    rows = packing.pack_documents(table(spark, texts)).toPandas()
    pieces = tokens.piece_ids(tokens.tokenizer_path())
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        ids = tokens.encode(texts[doc_id], pieces) + (1).to_bytes(4, "little")
        assert own.length.sum() == len(ids) // 4 and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 2048
    assert rows.length.sum() > 0.9 * 2048 * (rows.sequence_id.nunique() - 1)


def test_sequences_respect_every_limit():
    needs = np.random.default_rng(3).random((400, 3)) * [0.3, 0.1, 0.5]
    sequence, _ = packing.fill_sequences(needs)
    totals = np.array([needs[sequence == s].sum(axis=0) for s in np.unique(sequence)])
    assert (totals <= 1 + 1e-9).all() and len(totals) < 1.15 * needs.sum(axis=0).max() + 1


def test_limit_totals(spark):
    sizes = [0, 3, 3, 10, 5000, 9000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    for r in lengths.limit_totals(rows).collect():
        assert r.tokens_within == sum(min(n, r.n_tokens) for n in sizes)
        assert r.documents_over == sum(n > r.n_tokens for n in sizes)
        assert r.share_whole == pytest.approx(sum(n <= r.n_tokens for n in sizes) / len(sizes))


def test_repeated_words():
    words = "a b c d e x a b c d e y".split()
    assert quality.repeated_words(words) == 10 and quality.repeated_words(words[:8]) == 0
    assert quality.repeated_words(["a"] * 7) == 7


def test_boilerplate_goes_and_copies_stay(spark):
    notice = sentence(9999)
    texts = {i: text(i, 3) + "\n" + notice for i in range(60)}
    texts |= {100 + i: text(500, 3) for i in range(60)} | {300: notice + "\n" + "few words"}
    found = {r.doc_id: r for r in quality.clean_documents(table(spark, texts)).collect()}
    assert 300 not in found and len(found) == 120
    assert notice not in found[5].text and found[5].text == text(5, 3) and found[5].n_chars == len(found[5].text)


@pytest.mark.parametrize("together", [32_768, 1])
def test_repeated_strings_match_brute_force(spark, together, monkeypatch):
    passage = text(900, 6)
    texts = {i: text(i, 5) + (passage[i : i + 320] if i % 3 == 0 else "") + text(i + 400, 3) for i in range(60)}
    texts |= {100: texts[1], 101: "ab " * 200, 102: "x" * 250, 103: None, 104: texts[4][:-1] + "!", 105: "é" * 150}
    monkeypatch.setattr(repeats.repeated_strings, "__defaults__", (repeats.LENGTH, together))
    found = {r.doc_id: tuple(r)[1:] for r in repeats.removal_report(table(spark, texts)).collect()}
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts: dict[bytes, int] = {}
    for d in data.values():
        for i in range(len(d) - 199):
            starts[d[i : i + 200]] = starts.get(d[i : i + 200], 0) + 1
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 199):
            if starts[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        assert found[i] == (len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest()), i


def test_pipeline_on_tables(spark, sf):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf)
    assert packed.count() > 0


def test_many_equal_rows_lose_their_whole_text(spark):
    docs = table(spark, {1: text(5)}).select("*", F.explode(F.sequence(F.lit(1), F.lit(200))).alias("copy")).drop("copy")
    found = repeats.removal_report(docs).distinct().collect()
    assert len(found) == 1 and found[0].n_removed == found[0].n_bytes == len(text(5)) and found[0].n_spans == 1
