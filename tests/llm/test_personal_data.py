"""Patterns against their plain definition, and the tagger on unseen examples."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sessioncast.llm import personal_data as pii
from sessioncast.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def direct(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=1500, deadline=None)
@given(st.text("a.@-+ 0129(é\n%", max_size=40))
@example("mail a.b@c.d.e, x@@y.z@q.r 1.2.3.4.5.6.7.8 +1 (555) 010-9999 4111-1111 1111 1111 0001.0255.3.4")  # made up
@example("a@b.c.d@e.f 999.1.2.3.4 @x.y +12 +1234567890123456")
def test_patterns(text):
    assert pii.pattern_spans(text) == direct(text)


def test_long_runs_take_linear_time():
    for part in ("a", "1", "1.", "+1", "a@", "1 ", "@"):
        pii.pattern_spans(part * 200_000)


def test_gradients():
    random = np.random.default_rng(0)
    tagger = Tagger(3, hidden=4)
    tagger.weights = [w.astype(float) for w in tagger.weights]
    codes, labels = random.integers(0, 130, (5, 7)), random.integers(0, 3, (5, 7))
    _, found = tagger.gradients(codes, labels)
    for weights, slopes in zip(tagger.weights, found):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        values = []
        for step in (1e-3, -2e-3):
            weights[at] += step
            values.append(tagger.gradients(codes, labels)[0])
        weights[at] += 1e-3
        assert (values[0] - values[1]) / 2e-3 == pytest.approx(slopes[at], rel=1e-2)


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(8)
    words = lambda n: " ".join("".join(chr(97 + x) for x in random.integers(0, 26, random.integers(1, 9))) for _ in range(n))
    rows = [(i, f"{words(30)} {words(random.integers(1, 60))}") for i in range(400)]
    rows += [(500, None), (501, ""), (None, "x"), (502, "write to a.b@c.org"), (502, "write to a.b@c.org"), (503, "1" * 100_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS personal_data", "2 AS key")


@pytest.fixture(scope="module")
def tagger(docs):
    return pii.fit_tagger(docs)


def test_tagger_on_unseen_examples(docs, tagger):
    random = np.random.default_rng(77)
    texts, expected = [], []
    for row in docs.where("doc_id < 400").collect() * 2:
        cut = row.text.rfind(" ", 0, 120) + 1
        kind, example_text = pii.made_up_example(random)
        texts.append(f"{row.text[:cut]}{example_text} {row.text[cut:]}")
        expected.append((kind, cut, cut + len(example_text)))
    found = pii.tagged_spans(texts, tagger)
    hits = [e in f for e, f in zip(expected, found) if e[0]]
    wrong = [bool(f) for e, f in zip(expected, found) if not e[0]]
    assert np.mean(hits) > 0.85 and np.mean(wrong) < 0.05


def test_operator(docs, tagger):
    rows = {r.doc_id: r.personal_data for r in pii.find_personal_data(docs.where("doc_id >= 500"), tagger).collect()}
    assert [tuple(s) for s in rows[502]] == [("email", 9, 18, True)]
    assert rows[500] == rows[501] == rows[503] == []
    redacted = pii.redact(docs.where("doc_id in (500, 502)"), tagger).orderBy("doc_id").collect()
    assert [r.text for r in redacted] == [None, "write to <email>", "write to <email>"]
    assert pii.redact(docs.limit(0), tagger).count() == 0


def test_digests_of_given_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = pii.personal_data_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = direct(texts[r.doc_id])
        counts = [sum(s[0] == kind for s in spans) for kind in PLAIN]
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(r.spans.split(","))
