"""Language identification by unigrams of vocabulary pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability
is the sum over all ways to cut it into pieces, which a forward pass over its bytes adds up. Since
single bytes are pieces too, every word has a probability. The piece probabilities are fitted by
expectation-maximisation on the word counts of a bounded sample of labelled documents.

The languages are only compared with each other, so a text in none of them still gets the nearest
one. Its bytes are then less likely than those of the texts that the model has learned from, which
`surprise` tells.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.token_counts import byte_alphabet
from ledgerlake.llm.wordhash import BYTE_CODES, WORD_BASE, range_hashes, word_blocks
from ledgerlake.sources.staging import staged

TRAINING_DOCUMENTS = 500  # of each language, about
TRAINING_WORDS = 500_000  # different words of all languages, the most frequent ones
UNKNOWN = "und"
WORD_BYTES = 64  # a longer run of letters, as in scripts without blanks, is taken in parts
WORD_SIZES = (8, 16, 32, WORD_BYTES)  # words up to each size are handled together
ROUNDS = 3
SMOOTHING = 0.01
REMEMBERED_WORDS = 1_000_000
SUMS_AT_ONCE = 1 << 19
RESCALED_EVERY = 32  # bytes; keeps unlikely words from rounding to zero

_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_UP = np.array([pow(WORD_BASE, k, 1 << 64) for k in range(WORD_BYTES)], np.uint64)
_DOWN = np.array([pow(WORD_BASE, -k, 1 << 64) for k in range(WORD_BYTES)], np.uint64)


def vocabulary_pieces(vocabulary: str) -> set[bytes]:
    """The pieces of a byte-level vocabulary that can be part of a word, lower-cased, and every byte."""
    to_byte = {c: b for b, c in byte_alphabet().items()}
    pieces = {bytes(to_byte[c] for c in piece if c in to_byte).strip().lower() for piece in json.loads(vocabulary)["model"]["vocab"]}
    letters = {p for p in pieces if 0 < len(p) <= WORD_BYTES and not _GAPS[list(p)].any()}
    return letters | {bytes([b]) for b in range(256) if not _GAPS[b]}


def _sums(letters: np.ndarray) -> np.ndarray:
    """Running sums that give each part of each row a hash; equal parts have equal hashes."""
    sums = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
    np.cumsum((BYTE_CODES[letters] * _UP[:letters.shape[1]]).T, axis=0, out=sums[1:])
    return sums


def _padded(words: list[bytes]) -> np.ndarray:
    """The words' bytes as rows, filled up with zeros, which no piece contains."""
    width = max(map(len, words))
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


class LanguageModel:
    """Piece probabilities of each language; all are equal before the model is fitted."""

    def __init__(self, languages: list[str], pieces: set[bytes]):
        self.languages, self.lengths = languages, sorted(set(map(len, pieces)))
        by_length = [[p for p in pieces if len(p) == n] for n in self.lengths]
        self.pieces = np.unique(np.concatenate([_sums(_padded(some))[-1] for some in by_length]))
        self.chances = np.full((len(self.pieces), len(languages)), 1 / len(self.pieces))  # piece by language
        self.typical = np.full(len(languages), -1.0)  # log probability of a byte in the texts learned from
        self.known, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(languages)))

    def _cuts(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, their piece there) for every place where some words have a piece."""
        sums = _sums(letters)
        for start in range(letters.shape[1]):
            for end in (start + n for n in self.lengths if start + n <= letters.shape[1]):
                part = (sums[end] - sums[start]) * _DOWN[start]
                at = np.minimum(np.searchsorted(self.pieces, part), len(self.pieces) - 1)
                words = np.flatnonzero(self.pieces[at] == part)
                if len(words):
                    yield start, end, words, at[words]

    def forward(self, letters: np.ndarray, cuts: list | None = None) -> np.ndarray:
        """The probability of each word's beginnings: position by word by language."""
        sums = np.zeros((letters.shape[1] + 1, len(letters), len(self.languages)))
        sums[0] = 1
        for start, end, words, piece in cuts or self._cuts(letters):
            sums[end, words] += sums[start, words] * self.chances[piece]
        return sums

    def log_chances(self, letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language."""
        width, every = letters.shape[1], np.arange(len(letters))
        sums, scale = np.zeros((width + 1, len(letters), len(self.languages))), np.zeros((width + 1, len(letters), len(self.languages)))
        sums[0], reached = 1, 0
        for start, end, words, piece in self._cuts(letters):
            if start != reached and start % RESCALED_EVERY == 0:
                by = np.where(sums[start] > 0, sums[start], 1)
                sums[start:] /= by
                scale[start:] += np.log(by)
            reached = start
            sums[end, words] += sums[start, words] * self.chances[piece]
        return np.log(np.maximum(sums[sizes, every], 1e-300)) + scale[sizes, every]

    def fit(self, words: list[bytes], counts: np.ndarray) -> None:
        """One round of expectation-maximisation; counts has a column for each language."""
        used, sizes = np.zeros_like(self.chances), np.array([*map(len, words)])
        likely, length = np.zeros(len(self.languages)), counts.T @ sizes
        for rows in _groups(sizes, len(self.languages)):
            letters, every = _padded([words[k] for k in rows]), np.arange(len(rows))
            cuts = list(self._cuts(letters))
            before = self.forward(letters, cuts)
            whole = before[sizes[rows], every]
            seen = (counts[rows] > 0) & (whole > 0)
            likely += (counts[rows] * np.log(np.where(seen, whole, 1))).sum(axis=0)
            after = np.zeros_like(before)
            after[sizes[rows], every] = np.where(seen, counts[rows] / np.where(seen, whole, 1), 0)
            for start, end, at, piece in reversed(cuts):
                share = self.chances[piece] * after[end, at]
                after[start, at] += share
                share *= before[start, at]
                for k in range(len(self.languages)):
                    used[:, k] += np.bincount(piece, share[:, k], len(used))
        used += SMOOTHING
        self.chances, self.typical = used / used.sum(axis=0), np.minimum(likely / np.maximum(length, 1), -1e-9)

    def word_scores(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each distinct word in each language; known words are looked up."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.scores = self.known[:0], self.scores[:0]
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(at == len(self.known)) if not len(self.known) else np.flatnonzero(
            self.known[np.minimum(at, len(self.known) - 1)] != hashes)
        if len(new):
            fresh, sizes = np.zeros((len(new), len(self.languages))), ends[new] - starts[new]
            for rows in _groups(sizes, len(self.languages)):
                letters = _padded([data[starts[k]:ends[k]].tobytes() for k in new[rows]])
                fresh[rows] = self.log_chances(letters, sizes[rows])
            self.known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(self.known)
            self.known, self.scores = self.known[order], np.concatenate([self.scores, fresh])[order]
        return self.scores[np.searchsorted(self.known, hashes)]

    def predict(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(language number, its share of the probability, surprise) of lower-cased texts, block by block."""
        for block in word_blocks(texts, _GAPS):
            starts, ends = _parts(block.starts, block.ends)
            hashes, sample, inverse = np.unique(range_hashes(BYTE_CODES[block.data], starts, ends), return_index=True, return_inverse=True)
            scores = self.word_scores(hashes, block.data, starts[sample], ends[sample])[inverse]
            sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(scores, axis=0)])
            size = np.concatenate([[0], np.cumsum(ends - starts)])
            first = np.searchsorted(starts, block.texts)
            total, size = sums[first[1:]] - sums[first[:-1]], size[first[1:]] - size[first[:-1]]
            best = total.argmax(axis=1)
            each = total[np.arange(len(best)), best] / np.maximum(size, 1)
            yield best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), each / self.typical[best]


def _groups(sizes: np.ndarray, languages: int) -> Iterator[np.ndarray]:
    """Positions of words of similar size, so many that their sums fit into little memory."""
    for least, most in zip((0, *WORD_SIZES), WORD_SIZES):
        rows = np.flatnonzero((sizes > least) & (sizes <= most))
        step = max(1, SUMS_AT_ONCE // (most * languages))
        yield from (rows[k:k + step] for k in range(0, len(rows), step))


def _parts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges with those over WORD_BYTES cut into parts."""
    pieces = np.maximum(1, -(-(ends - starts) // WORD_BYTES))
    if len(pieces) and pieces.max() > 1:
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, ends = np.repeat(starts, pieces) + within * WORD_BYTES, np.repeat(ends, pieces)
        ends = np.minimum(starts + WORD_BYTES, ends)
    return starts, ends


def id_bucket(doc_id: Column, buckets: int = 5) -> Column:
    """A document's place in a split by id: crc32 of the id as text, a null id being empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % buckets


def training_sample(labelled: DataFrame, documents: int) -> DataFrame:
    """About `documents` texts of each non-null `lang`, or all if there are fewer, chosen by a hash of the id."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "doc_id", "text")
    share = staged(labelled.groupBy("lang").agg((F.lit(documents * 2.0**32) / F.count("*")).alias("below")), "language-shares")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    return labelled.join(share, "lang").where(place < F.col("below")).select("lang", "text")


def train(labelled: DataFrame, vocabulary_path: str | None = None, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on about `documents` texts of each non-null `lang`.

    Of their words, the TRAINING_WORDS most frequent ones come to the driver with their counts.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = vocabulary_pieces(file.read())
    words = (training_sample(labelled, documents)
             .select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7b-\x7f]+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").count().orderBy(F.desc("count"), "lang", "word").limit(TRAINING_WORDS).toArrow())
    languages = sorted(set(words.column("lang").to_pylist()))
    model, table = LanguageModel(languages, pieces), {}
    for lang, word, count in zip(*(words.column(c).to_pylist() for c in ("lang", "word", "count"))):
        word = word.encode()
        for k in range(0, len(word), WORD_BYTES):
            table.setdefault(word[k:k + WORD_BYTES], np.zeros(len(languages)))[languages.index(lang)] += count
    if table:
        for _ in range(ROUNDS):
            model.fit([*table], np.array([*table.values()]))
    return model


_loaded: dict[int, LanguageModel] = {}


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with three more columns: lang_pred, score (0 to 1) and surprise.

    surprise is the text's bits a byte over those of the texts learned from, in its language: about
    1 for a text in that language, more for others. A null text, one without a letter, or a model
    without languages gives `und`, score 0 and no surprise. Existing columns of these names are
    replaced; no other column but the text is looked at.
    """
    docs = docs.drop("lang_pred", "score", "surprise")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    number = uuid.uuid4().int

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if number not in _loaded:  # a worker process keeps the words it has scored
            _loaded.clear()
            _loaded[number] = shared.value
        model = _loaded[number]
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            lettered = batch.column("__tmp_lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score, surprise = np.zeros(len(batch), int), np.zeros(len(batch)), np.zeros(len(batch))
            if model.languages and len(batch):
                best, score, surprise = map(np.concatenate, zip(*model.predict(batch.column("__tmp_lower"))))
            found = names[np.where(lettered, best, len(names) - 1)]
            rest = batch.drop_columns(["__tmp_lettered", "__tmp_lower"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(found, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(surprise, mask=~lettered)],
                [*rest.schema.names, "lang_pred", "score", "surprise"])

    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("surprise", "double")
    return docs.withColumns({
        "__tmp_lower": F.lower("text"), "__tmp_lettered": F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))}).mapInArrow(predicted, schema)
