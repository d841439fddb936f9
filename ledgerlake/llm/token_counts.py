"""Token counts of texts under a byte-level BPE vocabulary, without producing the tokens."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The public pattern that byte-level BPE vocabularies cut a text with, before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_PIECES = 500_000
REMEMBERED_LENGTH = 64  # longer pieces are counted each time, which bounds the memory


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in such vocabularies: its own if it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class MergeCounter(dict):
    """Counts the tokens of a text; as a dict, it remembers the count of each piece."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.alphabet = byte_alphabet()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        count = self._merged(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def _merged(self, piece: str) -> int:
        """The number of symbols left when no adjacent pair can merge any more."""
        symbols = [self.alphabet[b] for b in piece.encode()]
        count, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(rank, k) for k in range(count - 1) if (rank := rank_of((symbols[k], symbols[k + 1]))) is not None]
        heapify(heap)
        left = count
        while heap:
            rank, k = heappop(heap)
            other = after[k]
            if not symbols[k] or other >= count or rank_of((symbols[k], symbols[other])) != rank:
                continue  # one of the two has merged with another symbol since
            symbols[k] += symbols[other]
            symbols[other] = ""
            after[k] = further = after[other]
            left -= 1
            if further < count:
                before[further] = k
                if (rank := rank_of((symbols[k], symbols[further]))) is not None:
                    heappush(heap, (rank, k))
            if before[k] >= 0 and (rank := rank_of((symbols[before[k]], symbols[k]))) is not None:
                heappush(heap, (rank, before[k]))
        return left

    def count(self, text: str) -> int:
        if self.special and (found := len(self.special.findall(text))):
            return found + sum(map(self.count_plain, self.special.split(text)))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        return sum(map(self.__getitem__, PIECES.findall(text)))


_counters: dict[int, MergeCounter] = {}


def token_counts(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit.

    `vocabulary_path` names a tokenizer file of the `tokenizers` library; by default it is
    byte_bpe_50k.json in the folder TOKENIZER_DIR. Only the machine that builds the plan reads it.
    A special token's own string inside a text counts as that one token. Null texts are empty.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _counters:  # a worker process keeps its counter for its next tasks
            _counters.clear()
            _counters[key] = MergeCounter(shared.value)
        counter = _counters[key]
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = [counter.count(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
