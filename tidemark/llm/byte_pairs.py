"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

The vocabulary file is that of a byte-level BPE model in the ``tokenizers``
JSON format.  Texts are cut into words by the model's pattern, and each word is
encoded on a contiguous array of ranks: the parts of the word lie side by side
with the rank of every adjacent pair; the smallest rank is found by a scan, its
boundary is deleted and the two neighbouring ranks are refreshed.  The scan
suits short words.  Long ones (an unbroken run of letters can be a whole text)
keep their pairs in a heap, which gives the same merges.

Ids equal those of the ``tokenizers`` library without added special tokens; a
special token spelt out in a text is one id, as there.  A missing text has no
ids and decodes to an empty text.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = 1 << 60
LONG_WORD = 200
KEPT_WORDS = 200_000
KEPT_LENGTH = 64
ROWS_AT_ONCE = 500


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class BytePairs:
    """Words to ids and ids to bytes; ``words`` keeps the ids of frequent short words."""

    def __init__(self, vocabulary: str) -> None:
        model = json.loads(vocabulary)
        ids, letters = model["model"]["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.of_byte = [ids[letters[b]] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        byte_of = {letter: b for b, letter in letters.items()}
        self.bytes_of = {i: bytes(byte_of[x] for x in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.pattern = regex.compile(PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: bytes) -> list[int]:
        parts, ranks_of = [self.of_byte[b] for b in word], self.ranks.get
        if len(parts) > LONG_WORD:
            return self._encode_long(parts)
        ranks = [ranks_of(pair, NO_RANK) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < NO_RANK:
            at = ranks.index(least)
            parts[at : at + 2] = [self.merged[least]]
            del ranks[at]
            if at:
                ranks[at - 1] = ranks_of((parts[at - 1], parts[at]), NO_RANK)
            if at < len(ranks):
                ranks[at] = ranks_of((parts[at], parts[at + 1]), NO_RANK)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(r, i) for i in range(n - 1) if (r := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] < 0 or j >= n or self.ranks.get((parts[i], parts[j])) != rank:
                continue  # the pair has gone meanwhile
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(waiting, (r, a))
        return [x for x in parts if x >= 0]

    def ids_of(self, word: str) -> tuple[int, ...]:
        """The ids of a word that ``words`` doesn't hold.

        A full table is put aside; words still in use come back from it, the others go with the next one.
        """
        found = self.older.get(word) or tuple(self.encode_word(word.encode()))
        if len(word) <= KEPT_LENGTH:
            if len(self.words) >= KEPT_WORDS:
                self.words, self.older = {}, self.words
            self.words[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        if self.specials and any(x in text for x in self.special):
            pieces = self.specials.split(text)
            return [i for k, piece in enumerate(pieces) for i in ([self.special[piece]] if k % 2 else self.encode_plain(piece))]
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        found = self.pattern.findall(text)
        known = list(map(self.words.get, found))
        if None in known:
            known = [ids or self.words.get(word) or self.ids_of(word) for word, ids in zip(found, known, strict=True)]
        return list(chain.from_iterable(known))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.get, ids.tolist(), repeat(b""))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> BytePairs:
    """One per Python worker; kept from batch to batch."""
    return BytePairs(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, vocabulary: str, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None
) -> DataFrame:
    """``docs`` with a column of the ids of each text; a column of that name is replaced.

    With ``decoded_column`` the ids are decoded again in the same pass, into a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = [ids_column, *([decoded_column] if decoded_column else [])]
    others = [c for c in docs.columns if c not in added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(shared.value)
        for batch in chain.from_iterable(map(_slices, batches)):
            found = [np.array(model.encode(text.as_py() or ""), np.int32) for text in batch[text_column]]
            ends = np.cumsum([0, *map(len, found)])
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))]
            if decoded_column:
                columns.append(pa.array(map(model.decode, found), pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *columns], [*others, *added])

    rest = docs.select(*others)
    kinds = {ids_column: F.array().cast("array<int>")} | ({decoded_column: F.lit("")} if decoded_column else {})
    return docs.select(*dict.fromkeys([*others, text_column])).mapInArrow(encode, rest.withColumns(kinds).schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of ``ROWS_AT_ONCE`` rows, so that the ids of few texts are held at a time."""
    return (batch.slice(n, ROWS_AT_ONCE) for n in range(0, batch.num_rows, ROWS_AT_ONCE))


def decode_documents(encoded: DataFrame, vocabulary: str, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with a column of the decoded texts; a column of that name is replaced."""
    encoded = encoded.drop(text_column)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(shared.value)
        for batch in batches:
            texts = [model.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch[ids_column]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])

    return encoded.mapInArrow(decode, encoded.withColumn(text_column, F.lit("")).schema)


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every stored document and decode it again: token counts and digests of ids and text."""
    vocabulary = read_vocabulary(vocabulary_path)
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return encode_documents(docs, vocabulary, decoded_column="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
