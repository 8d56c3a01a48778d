"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns with checks find the usual forms.  A character tagger (see ``tagger``)
adds forms that they miss, such as spaced-out addresses or phone numbers
without a plus sign.  It is trained on snippets of the corpus, labelled by the
patterns, with made-up personal data of many forms put in.

Every kind has a digit or an at sign, so the tagger reads the overlapping
windows around these, which covers all it could find.  A span cut by a window's
edge is left to the neighbour that sees it whole; spans that touch each other or
a pattern's finding are then reconciled over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm.tagger import Tagger, character_codes
from sessioncast.llm.words import small_batches
from sessioncast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SNIPPET_LIMIT = 1_500  # snippets with digits or at signs, and as many without, that the tagger is trained on
EPOCHS = 9
TRAINED = 64  # characters of a training window
STRIDE = 48  # characters from one window to the next; a window has twice as many
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_MARK = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a finding's numbers can be what its kind says."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == "email":
        return re.search(r"[A-Za-z0-9].*@.*[A-Za-z0-9].*[A-Za-z0-9]", text, re.S) is not None
    if kind == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in numbers)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and position; each kind without overlaps."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    for kind, pattern in _NUMBERS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


def _with_check_digit(digits: str) -> str:
    return next(digits + d for d in "0123456789" if passes_luhn(digits + d))


def made_up_example(random: np.random.Generator) -> tuple[str | None, str]:
    """A made-up finding with its kind, or something alike that is none (kind None)."""
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    name = lambda: "".join(chr(97 + x) for x in random.integers(0, 26, random.integers(2, 9)))
    one = lambda *options: options[random.integers(len(options))]
    kind = one(*KINDS, None)
    if kind == "email":
        local = one(name(), f"{name()}.{name()}", f"{name()}{digits(2)}", f"{name()}_{name()}")
        dot = one(".", ".", " . ", " dot ")
        return kind, local + one("@", "@", " @ ", "(@)", "[@]") + name() + dot + one("example" + dot, "") + one("com", "org", "net", "de")
    if kind == "ip":
        return kind, one(".", " . ", ". ").join(map(str, random.integers(1, 256, 4)))
    if kind == "card":
        number = _with_check_digit(digits(15))
        return kind, one("", " ", "-", ".", "  ").join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        a, b, c = digits(3), digits(3), digits(4)
        return kind, one(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"001 {a} {b} {c}", f"1-{a}-{b}-{c}", f"+{digits(2)}{a}{b}{c}", f"{a}/{b}-{c}")
    date = f"20{digits(2)}-{random.integers(1, 13):02}-{random.integers(1, 29):02}"
    token = "".join("0123456789abcdef"[x] for x in random.integers(0, 16, 32))
    return None, one(digits(int(random.integers(1, 16))), f"{digits(1)}.{digits(1)}", date, f"{date} 1{digits(1)}:0{digits(1)}", f'"{token}"', f"{digits(3)},{digits(3)}", f"@{name()}", f"{digits(2)} %")


def training_windows(marked: list[str], plain: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(characters, labels): snippets as they are, and snippets with made-up examples put in.

    Label 0 is text, 1 + 2k begins a span of kind k, and 2 + 2k continues it.
    """
    random = np.random.default_rng(11)
    size = TRAINED
    codes, labels = [], []

    def add(text: str, spans: list[tuple[str, int, int]], start: int) -> None:
        row = np.zeros(len(text) + size, np.int64)
        for kind, a, b in spans:
            row[a:b] = 2 + 2 * KINDS.index(kind)
            row[a] -= 1
        codes.append(character_codes(text[start : start + size], size))
        labels.append(row[start : start + size])

    for text in marked:
        add(text, pattern_spans(text), max(0, len(text) - size) // 2)
    for text in islice(cycle(plain or ["some words around it"]), 3 * SNIPPET_LIMIT // 2):
        cut = text.rfind(" ", 0, int(random.integers(1, size))) + 1
        kind, example = made_up_example(random)
        text = text[:cut] + example + " "[: random.integers(8)] + text[cut:]
        spans = [s for s in pattern_spans(text) if s[2] <= cut or s[1] >= cut + len(example)]
        add(text, spans + [(kind, cut, cut + len(example))] * (kind is not None), max(0, cut - int(random.integers(0, TRAINED // 2))))
    return np.array(codes), np.array(labels)


def fit_tagger(docs: DataFrame) -> Tagger:
    """Train the tagger on a bounded number of snippets, those with the smallest text hashes."""

    def snippets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                mark = _MARK.search(text, key % len(text)) or _MARK.search(text)
                middle = mark.start() if mark else key % len(text)
                rows.append((mark is not None, key, text[max(0, middle - 2 * STRIDE) : middle + 2 * STRIDE]))
            yield pd.DataFrame(rows, columns=["marked", "key", "snippet"])

    texts = docs.where("length(text) > 0").select(F.xxhash64("text").alias("key"), "text")
    found = texts.mapInPandas(snippets, "marked boolean, key long, snippet string")
    some = [[r.snippet for r in found.where(c).orderBy("key", "snippet").limit(SNIPPET_LIMIT).collect()] for c in ("marked", "NOT marked")]
    tagger = Tagger(1 + 2 * len(KINDS), hidden=16)
    tagger.fit(*training_windows(*some), EPOCHS)
    return tagger


def _snapped(kind: str, text: str, start: int, end: int) -> tuple[int, int]:
    """Move a span's ends to those of whole words or numbers."""
    first = re.compile(r"[A-Za-z0-9]" if kind == "email" else r"[0-9+(]").search(text, start, end)
    start = first.start() if first else end
    while end > start and not text[end - 1].isalnum():
        end -= 1
    while 0 < start < end and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while start < end < len(text) and text[end].isalnum():
        end += 1
    return start, end


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """What the tagger finds in each text, without overlaps, longest first."""
    size = 2 * STRIDE
    places = [(n, cell * STRIDE) for n, text in enumerate(texts) for cell in sorted({c for m in _MARK.finditer(text) for c in (max(0, m.start() // STRIDE - 1), m.start() // STRIDE)})]
    found: list[set] = [set() for _ in texts]
    for at in range(0, len(places), 512):
        part = places[at : at + 512]
        labels = tagger.decode(np.stack([character_codes(texts[n][start : start + size], size) for n, start in part]))
        for (n, start), row in zip(part, labels):
            kinds = (row + 1) // 2
            cuts = np.flatnonzero(np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (row[1:] % 2 == 1), [True]]))
            for a, b in zip(cuts, cuts[1:]):
                whole = (a > 0 or start == 0) and (b < size or start + size >= len(texts[n]))
                if kinds[a] and whole:
                    kind = KINDS[kinds[a] - 1]
                    found[n].add((kind, *_snapped(kind, texts[n], int(start + a), int(min(start + b, len(texts[n]))))))
    out = []
    for text, spans in zip(texts, found):
        kept: list[tuple[str, int, int]] = []
        for kind, a, b in sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[0])):
            if is_valid(kind, text[a:b]) and all(b <= x or a >= y for _, x, y in kept):
                kept.append((kind, a, b))
        out.append(kept)
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add ``personal_data``: kind, start, end (exclusive, in characters) and whether a pattern found it.

    Findings come by kind, then position.  Null and empty texts have none.  What
    the tagger finds is added where no pattern's finding overlaps.  A column
    named personal_data is replaced; other columns stay.  Without a tagger, one
    is trained on these documents.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(tagger or fit_tagger(docs))

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        listed = [text if text and _MARK.search(text) else "" for text in texts]
        rows = []
        for text, tagged in zip(listed, tagged_spans(listed, shared.value)):
            base = pattern_spans(text) if text else []
            more = [s for s in tagged if all(s[2] <= a or s[1] >= b for _, a, b in base)]
            found = sorted([(KINDS.index(k), a, b, True) for k, a, b in base] + [(KINDS.index(k), a, b, False) for k, a, b in more])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": known} for k, a, b, known in found])
        return pd.Series(rows, dtype=object)

    return docs.withColumn("personal_data", spans("text"))


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets; overlapping findings become one."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, found: pd.Series) -> pd.Series:
        rows = []
        for text, spans in zip(texts, found):
            parts, at = [], 0
            for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            rows.append("".join(parts) + text[at:] if len(spans) else text)
        return pd.Series(rows, dtype=object)

    return find_personal_data(docs, tagger).withColumn("text", without("text", "personal_data")).select(*docs.columns)


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' findings, and all findings as text."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s.base)
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))
    number = lambda kind: F.size(F.filter(base, lambda s: s.kind == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
