"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

The file is a ``tokenizers`` JSON file with a byte-level BPE model whose words
end in a suffix.  Encoding gives the ids that library gives, without adding
special tokens.  Each distinct word is encoded once per task and remembered.

A short word keeps its parts and the merge rank of every adjacent pair in two
small lists: the smallest rank is found by a scan, its boundary deleted, and the
two neighbouring ranks refreshed.  Words of many parts use a heap of ranks
instead, so a text without white space does not take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm.words import encoded, small_batches
from sessioncast.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
_ID_BITS = 20  # bits of a token id
_ID_MASK = (1 << _ID_BITS) - 1
_NEVER = 1 << 60  # rank of a pair that doesn't merge
_SHORT = 64  # parts up to which a word is scanned
_REMEMBERED = 150_000  # words a task remembers
_SLICE = 256  # texts held as Python objects at once
_REMEMBERED_BYTES = 48  # longest remembered word


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + suffix] for c in letters]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            # One number per pair: the rank, then the id of the merged token.
            self.merges[vocabulary[left] << _ID_BITS | vocabulary[right]] = rank << _ID_BITS | vocabulary[left + right]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.added = added
        self.markers = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.tokens = np.empty(1 + max([*vocabulary.values(), *added.values()]), object)
        for table in (vocabulary, added):
            for token, number in table.items():
                self.tokens[number] = token
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.known: dict[bytes, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece (a run of letters, a digit or a run of signs)."""
        inner, merge = self.inner, self.merges.get
        parts = [inner[b] for b in piece]
        parts[-1] = self.last[piece[-1]]
        if len(parts) > _SHORT:
            return self._merge_long(parts)
        ranks = [merge(left << _ID_BITS | right, _NEVER) for left, right in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == _NEVER:
                break
            i = ranks.index(least)
            parts[i] = new = least & _ID_MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merge(parts[i - 1] << _ID_BITS | new, _NEVER)
            if i < len(ranks):
                ranks[i] = merge(new << _ID_BITS | parts[i + 1], _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merge = self.merges.get
        pairs = ((merge(left << _ID_BITS | right), i, left, right) for i, (left, right) in enumerate(zip(parts, parts[1:])))
        heap = [entry for entry in pairs if entry[0] is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = rank & _ID_MASK, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (rank := merge(parts[a] << _ID_BITS | parts[after[a]])) is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[after[a]]))
        return [p for p in parts if p >= 0]

    def _plain(self, text: str) -> list[int]:
        # One capital sigma at a time, as a lower-case final sigma depends on the letters around it.
        low = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [number for piece in self.pieces.findall(low) for number in self.merge(piece.encode())]

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Ids of a run of characters without ASCII white space."""
        text = word.decode()
        if self.markers and "<|" in text:
            found = []
            for part in self.markers.split(text):
                found += [self.added[part]] if part in self.added else self._plain(part)
            return tuple(found)
        return tuple(self._plain(text))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; null and empty texts have none."""
        ids: list[int] = []
        for word in encoded(text).split():
            found = self.known.get(word)
            if found is None:
                found = self.encode_word(word)
                if len(word) <= _REMEMBERED_BYTES:
                    if len(self.known) >= _REMEMBERED:
                        self.known.clear()
                    self.known[word] = found
            ids += found
        return np.array(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of a list of ids joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(self.tokens[ids])


_encoders: dict[int, Encoder] = {}


class Vocabulary:
    """A vocabulary file's content, sent to executors; each Python worker builds its encoder once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = spark.sparkContext.broadcast(json.load(file))
        self.key = hash((path, os.path.getmtime(path), id(self.spec)))

    def encoder(self) -> Encoder:
        if self.key not in _encoders:
            _encoders.clear()
            _encoders[self.key] = Encoder(self.spec.value)
        return _encoders[self.key]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text (empty for null); a column named ids is replaced."""

    small_batches(docs)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder()
        found, ends = array("i"), [0]
        for at in range(0, len(texts), _SLICE):
            for text in texts.slice(at, _SLICE).to_pylist():
                found.frombytes(encoder.encode(text).tobytes())
                ends.append(len(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return docs.withColumn("ids", ids(text))


def decode(frame: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; a column named decoded is replaced."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder()
        parts = [pa.array([], pa.string())]
        for at in range(0, len(ids), _SLICE):
            lists = [i.values.to_numpy() if i.is_valid else [] for i in ids.slice(at, _SLICE)]
            parts.append(pa.array([encoder.decode(i) if len(i) else "" for i in lists], pa.string()))
        return pa.concat_arrays(parts)

    return frame.withColumn("decoded", decoded("ids"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens and SHA-256 digests of the ids and the decoded text.

    ``tokenizers`` is the folder of the vocabulary files, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    frame = decode(encode(docs, vocabulary), vocabulary)
    return frame.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
