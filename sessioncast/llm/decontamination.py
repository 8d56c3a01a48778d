"""Documents that give away benchmark items, as copies or as paraphrases.

Short benchmark texts are one section each, and longer ones are cut into sections
that overlap.  Sections consist of one or two passages of up to ``2 * STEP`` words.  A randomised singular value decomposition of the passages' TF-IDF
matrix gives a latent space.  Every document is folded into it as overlapping
passages, and those whose cosine with a benchmark passage reaches ``COSINE``, or
that hold ``HELD`` of its squared length whatever stands around it, are candidates.  Each is then held against the whole section by the longest common
subsequence of words: a long one is a copy, a shorter one is a paraphrase if
the passage also has the item's answer.

Terms weigh by their inverse document frequency, which is above zero for all of
them: an item that very many documents quote still has a place.  Large benchmarks have many
latent spaces, factorised in tasks of their own, so a space and what executors
receive at once stay small.  Documents are never compared with each other, nor moved.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import words as W
from sessioncast.session import materialize, scratch_path
from sessioncast.sources.tables import read_table

STEP = 24  # words from one passage to the next; a passage has twice as many
WHOLE = 3 * STEP  # words of the longest benchmark text that is judged as a whole; longer ones are judged by passages
REACH = 192  # words around a passage of a long text among which its answer counts
COSINE = 0.12  # least latent similarity of a candidate
HELD = 0.3  # part of a benchmark passage's squared length that makes a candidate among any other words
COPY = 0.8  # share of a section's words that a copy has in the same order
PARAPHRASE = 0.6  # the same for a paraphrase, which must have the answer too
KEPT = 0.8  # part of every benchmark passage's squared length that the latent space keeps
SECTIONS_PER_SPACE = 128
SPACES_PER_PASS = 8
TERM_BITS = 20  # terms are hashed into 2**TERM_BITS buckets
COUNT_BITS = 16  # and counted in 2**COUNT_BITS
_AT_ONCE = 1 << 16  # words compared at once
_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
LEAK_TYPE = "array<struct<item_id: long, cosine: double, share: double, kind: string>>"


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words without case and punctuation."""
    return W.word_hashes(W.encoded(text.lower() if text else "").translate(_PLAIN).split())


def term_weights(docs: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each count bucket, at least log 2.

    Texts with the same set of terms count once, however many copies there are.
    """

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(W.bucket_of(plain_words(t), COUNT_BITS)).astype(np.uint16).tobytes() for t in texts], dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((1 << COUNT_BITS) + 1, np.int64)  # the last one counts texts
        for batch in batches:
            total[:-1] += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.uint16), minlength=1 << COUNT_BITS)
            total[-1] += len(batch)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    distinct = docs.select(terms("text").alias("terms")).distinct()
    rows = distinct.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones((1 << COUNT_BITS) + 1)
    counts[rows["bucket"]] += rows["n"]
    return np.log1p(counts[-1] / counts[:-1]).astype(np.float32)


def answer_of(text: str) -> str:
    """The last sentence of a benchmark text, which stands for the answer if the table has no column for it."""
    return re.split(r"[.!?\n]", text.strip().rstrip(".!?"))[-1]


def benchmark_sections(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, answer, reach) of each section, with arrays of word hashes; texts without words have none.

    The sections of a long text overlap by half, so one of them lies within any quote of three ``STEP``s.
    """
    answers = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text, answer in zip(batch["item_id"], batch["text"], batch["answer"]):
                words = plain_words(text).view(np.int64)
                answer = plain_words(answer or answer_of(text or "")).view(np.int64)[:REACH]
                if len(words) > WHOLE:
                    last = len(words) - 2 * STEP
                    rows += [(item, words[at : at + 2 * STEP], answer, REACH) for at in [*range(0, last, STEP), last]]
                elif len(words):
                    rows.append((item, words, answer, len(words)))
            yield pd.DataFrame(rows, columns=["item_id", "words", "answer", "reach"])

    items = benchmark.select(F.col("item_id").cast("long"), "text", answers.alias("answer")).where("item_id IS NOT NULL").distinct()
    return items.mapInPandas(cut, "item_id long, words array<long>, answer array<long>, reach int")


def latent_basis(matrix: np.ndarray, rank: int = 64) -> np.ndarray:
    """Leading right singular vectors (terms x rank) by a randomised decomposition with power iterations.

    The rank grows until every row keeps ``KEPT`` of its squared length, so no passage is lost.
    """
    random = np.random.default_rng(17)
    squares = (matrix**2).sum(axis=1)
    while True:
        rank = min(rank, *matrix.shape)
        sketch = matrix @ random.standard_normal((matrix.shape[1], min(rank + 8, *matrix.shape)), np.float32)
        for _ in range(2):
            sketch = matrix @ (matrix.T @ np.linalg.qr(sketch)[0])
        near = np.linalg.qr(sketch)[0]
        basis = np.linalg.svd(near.T @ matrix, full_matrices=False)[2][:rank].T
        if rank == min(matrix.shape) or (((matrix @ basis) ** 2).sum(axis=1) >= KEPT * squares).all():
            return np.ascontiguousarray(basis, np.float32)
        rank *= 2


class LatentSpace:
    """A group of benchmark sections, the latent positions of their passages, and the terms that lead there."""

    def __init__(self, items: list[int], sections: list[np.ndarray], answers: list[np.ndarray], reaches: list[int], weights: np.ndarray):
        self.items, self.sections, self.answers, self.reaches = items, sections, answers, reaches
        passages = [(n, s[at : at + 2 * STEP]) for n, s in enumerate(sections) for at in range(0, max(len(s) - STEP, 1), STEP)]
        self.section = np.array([n for n, _ in passages])
        buckets = [W.bucket_of(p.view(np.uint64), TERM_BITS) for _, p in passages]
        self.terms, slots = np.unique(np.concatenate(buckets), return_inverse=True)
        matrix = np.zeros((len(passages), len(self.terms)), np.float32)
        np.add.at(matrix, (np.repeat(np.arange(len(passages)), [len(b) for b in buckets]), slots), 1)
        weight = weights[self.terms >> (TERM_BITS - COUNT_BITS)]
        matrix *= weight
        self.lengths = np.linalg.norm(matrix, axis=1)
        matrix /= self.lengths[:, None]
        basis = latent_basis(matrix)
        self.latent = matrix @ basis
        # Adds up to the latent position of a passage; the last row is for all other terms.
        self.folding = np.vstack([basis * weight[:, None], np.zeros((1, basis.shape[1]), np.float32)])

    def candidates(self, terms: np.ndarray, joined: np.ndarray, lengths: np.ndarray) -> tuple:
        """(window, section, cosine) of near passages.

        ``terms`` has a row for each block, ``joined`` tells whether the next
        block continues the text, and ``lengths`` are those of the windows.
        """
        folded = np.zeros((len(terms), self.folding.shape[1]), np.float32)
        for column in self.table[terms].T:
            folded += self.folding[column]
        windows = folded + np.roll(folded, -1, axis=0) * joined[:, None]
        common = windows @ self.latent.T
        window, passage = np.nonzero(common >= np.minimum(COSINE * lengths[:, None], HELD * self.lengths))
        return window, self.section[passage], common[window, passage] / lengths[window]

    def open(self) -> None:
        """Prepare the lookup table of terms and the sections' words, once in each process."""
        if not hasattr(self, "table"):
            self.table = np.full((1 << TERM_BITS) + 1, -1, np.int32)
            self.table[self.terms] = np.arange(len(self.terms))
            self.plain = [s.view(np.uint64).tolist() for s in self.sections]


def common_words(section: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the section."""
    places: dict[int, int] = {}
    for i, word in enumerate(section.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = whole = (1 << len(section)) - 1
    for word in text.tolist():
        if found := places.get(word):
            both = row & found
            row = ((row + both) | (row - both)) & whole
    return len(section) - row.bit_count()


def nearby_words(section: np.ndarray, text: np.ndarray) -> int:
    """The same within a stretch of the text that is half as long again as the section, wherever most of them are.

    Words that are common in any text would otherwise be found scattered over a long one.
    """
    width, step = len(section) * 3 // 2 + 1, max(1, len(section) // 8)
    return max(common_words(section, text[at : at + width]) for at in range(0, max(1, len(text) - width + step), step))


def has_answer(space: LatentSpace, section: int, text: np.ndarray, start: int) -> bool:
    """Whether the text has the section's answer around the passage at ``start``."""
    answer, reach = space.answers[section].view(np.uint64), space.reaches[section]
    return nearby_words(answer, text[max(0, start - reach) : start + 2 * STEP + reach]) == len(answer)


def find_leaks(texts: list[str | None], spaces: list[LatentSpace], weights: np.ndarray) -> list[list[dict]]:
    """Leaked items of each text; an item appears once for each of its leaked sections."""
    leaks: list[dict] = [{} for _ in texts]

    def compare(pieces: list[tuple[int, int, np.ndarray]], words: list[np.ndarray]) -> None:
        sizes = np.array([-(-len(w) // STEP) for w in words])
        ends = np.cumsum(sizes)
        blocks = np.concatenate([np.arange(len(w)) // STEP + end - size for w, end, size in zip(words, ends, sizes)])
        terms = W.bucket_of(np.concatenate(words), TERM_BITS)
        weight = weights[terms >> (TERM_BITS - COUNT_BITS)]
        rows = np.full((ends[-1], STEP), 1 << TERM_BITS)  # short blocks are filled up with a term that no space has
        rows[blocks, np.concatenate([np.arange(len(w)) % STEP for w in words])] = terms
        joined = np.ones(ends[-1], np.float32)
        joined[ends - 1] = 0
        squares = np.bincount(blocks, weight.astype(float) ** 2, ends[-1] + 1)
        lengths = np.sqrt(np.maximum(squares[:-1] + squares[1:] * joined, 1e-9)).astype(np.float32)
        for number, space in enumerate(spaces):
            last = -1
            for window, section, cosine in zip(*(found.tolist() for found in space.candidates(rows, joined, lengths))):
                if window != last:
                    last = window
                    piece = int(np.searchsorted(ends, window, "right"))
                    text, start, whole = pieces[piece]
                    start += int(window - ends[piece] + sizes[piece]) * STEP
                    around = set(whole[max(0, start - WHOLE) : start + 2 * STEP + WHOLE].tolist())
                if sum(map(around.__contains__, space.plain[section])) < PARAPHRASE * len(space.plain[section]):
                    continue  # too few of the words are there, in whatever order
                wanted = space.sections[section]
                before = leaks[text].get((number, section), (0.0, 0.0, ""))
                if before[1] == 1:
                    leaks[text][number, section] = (max(before[0], float(cosine)), *before[1:])
                    continue
                near = whole[max(0, start - len(wanted)) : start + 2 * STEP + len(wanted)]
                share = common_words(wanted.view(np.uint64), near) / len(wanted)
                if share > before[1] and share >= PARAPHRASE:
                    share = nearby_words(wanted.view(np.uint64), near) / len(wanted)
                kind = "copy" if share >= COPY else "paraphrase"
                if share > before[1] and (share >= COPY or share >= PARAPHRASE and has_answer(space, section, whole, start)):
                    leaks[text][number, section] = (float(cosine), share, kind)

    pieces, words, size = [], [], 0
    for number, text in enumerate(texts):
        whole = plain_words(text)
        for at in range(0, len(whole), _AT_ONCE):  # the pieces of a long text overlap by half a passage
            pieces.append((number, at, whole))
            words.append(whole[at : at + _AT_ONCE + STEP])
            size += len(words[-1])
            if size >= _AT_ONCE:
                compare(pieces, words)
                pieces, words, size = [], [], 0
    if pieces:
        compare(pieces, words)
    return [
        [{"item_id": spaces[n].items[s], "cosine": c, "share": share, "kind": kind} for (n, s), (c, share, kind) in sorted(found.items())]
        for found in leaks
    ]


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document gives away, with cosine, share of common words and kind.

    Null and empty texts leak nothing, and benchmark rows without an id or
    without words can't be leaked.  An item longer than
    ``WHOLE`` words appears once for each leaked section.  A column named
    leaks is replaced; other columns stay.
    """
    W.small_batches(docs)
    spark = docs.sparkSession
    weights = term_weights(docs)
    shared_weights = spark.sparkContext.broadcast(weights)
    sections = materialize(benchmark_sections(benchmark))
    spaces = -(-sections.count() // SECTIONS_PER_SPACE)

    def factorise(rows: pd.DataFrame) -> pd.DataFrame:
        space = LatentSpace(rows["item_id"].tolist(), rows["words"].tolist(), rows["answer"].tolist(), rows["reach"].tolist(), shared_weights.value)
        return pd.DataFrame({"space": [rows["space"].iloc[0]], "content": [pickle.dumps(space)]})

    numbered = sections.withColumn("space", F.pmod(F.hash("item_id", "words"), F.lit(max(spaces, 1))))
    factorised = materialize(numbered.groupBy("space").applyInPandas(factorise, "space int, content binary"))
    passes = [factorised.where(F.col("space").between(at, at + SPACES_PER_PASS - 1)) for at in range(0, spaces, SPACES_PER_PASS)]
    if len(passes) < 2:
        return docs.withColumn("leaks", _search(passes[0], shared_weights)("text") if passes else F.array().cast(LEAK_TYPE))
    # Each pass is a job of its own, so a worker holds the spaces of one pass only. What it finds is kept by text.
    path, key = scratch_path(spark, "leaks"), F.sha2("text", 256).alias("__text")
    for some in passes:
        found = docs.select(key, _search(some, shared_weights)("text").alias("leaks")).where(F.size("leaks") > 0)
        found.dropDuplicates(["__text"]).write.mode("append").parquet(path)
    leaks = spark.read.schema(f"__text string, leaks {LEAK_TYPE}").parquet(path).groupBy("__text").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    marked = docs.drop("leaks").withColumn("__text", key).join(leaks, "__text", "left")
    return marked.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAK_TYPE))).drop("__text")


def _search(factorised: DataFrame, weights):
    """A column function that looks texts up in a few latent spaces."""
    contents = [pickle.loads(row.content) for row in factorised.orderBy("space").collect()]
    shared = factorised.sparkSession.sparkContext.broadcast(contents)

    @F.pandas_udf(LEAK_TYPE)
    def search(texts: pd.Series) -> pd.Series:
        for space in shared.value:
            space.open()
        return pd.Series(find_leaks(texts.tolist(), shared.value, weights.value), dtype=object)

    return search


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it gives away: doc_id, item_id, cosine, share, kind."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = mark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    best = F.max(F.struct("leak.share", "leak.cosine", "leak.kind"))
    return found.groupBy("doc_id", "leak.item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.cosine", "best.share", "best.kind")
