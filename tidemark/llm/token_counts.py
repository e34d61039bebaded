"""Token counts under a unigram vocabulary, without making the tokens.

The pieces come from a SentencePiece model, and their log-probabilities from
the documents.  A byte-pair model has no probabilities of its own: its scores
only rank the merges, and sums of them would favour short pieces.

For each distinct word an Aho-Corasick automaton lists the pieces of the
vocabulary inside it, and dynamic programming carries the best score and
its number of pieces.  No piece reaches past a word's start, so the counts
of a text's words add up to the text's.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.folding import blocks

#: Marks the start of a word in the vocabulary.
MARK = "▁"
#: An unknown character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Pieces with a lower score are placeholders that no text is meant to use.
LEAST_SCORE = -1e8
#: Words whose counts are remembered, for each Python worker.
REMEMBERED = 500_000


def _usable_pieces(model) -> dict[int, str]:
    """Ids and pieces of a SentencePiece model, without control pieces, byte pieces and placeholders."""
    pieces = {k: model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_unknown(k) or model.is_control(k) or model.is_byte(k) or model.is_unused(k))
              and model.get_score(k) > LEAST_SCORE}
    if inner := [piece for piece in pieces.values() if MARK in piece[1:]]:
        raise ValueError(f"pieces that reach past a word's start: {inner[:5]}")
    return pieces


def estimated_vocabulary(docs: DataFrame, path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model, with their log-probabilities in ``docs``.

    ``path`` is a file that Spark's driver can read.  All documents are split
    by the model itself, and each piece's share of the pieces found is its
    probability.  One is added to every count, so a piece that never occurs
    stays possible.  The mark by itself is always a piece.
    """
    import sentencepiece

    with open(path, "rb") as file:
        proto = file.read()
    pieces = _usable_pieces(sentencepiece.SentencePieceProcessor(model_proto=proto))
    shared = docs.sparkSession.sparkContext.broadcast(proto)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        totals, words = np.zeros(model.get_piece_size(), np.int64), Counter()

        def split() -> None:
            asked = list(words)
            for at in range(0, len(asked), 10_000):
                part = asked[at:at + 10_000]
                ids = model.encode(part, num_threads=1)
                times = np.repeat([words[word] for word in part], [len(i) for i in ids])
                np.add.at(totals, np.fromiter(chain.from_iterable(ids), np.int64), times)
            words.clear()

        for batch in batches:
            for part in blocks(batch, 0):
                coded = pc.split_pattern(part.column(0).fill_null(""), " ").flatten().dictionary_encode()
                times = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                for word, n in zip(coded.dictionary.to_pylist(), times.tolist()):
                    words[word] += n
                if len(words) >= REMEMBERED:
                    split()
        split()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["piece", "n"])

    counted = docs.select("text").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n"))
    counts = {piece: 1 for piece in [*pieces.values(), MARK]}
    for k, n in counted.collect():  # no more rows than the model has pieces
        if k in pieces:
            counts[pieces[k]] += n
    total = sum(counts.values())
    return [(piece, math.log(n / total)) for piece, n in counts.items()]


class PieceCounter:
    """Best score and number of pieces of single words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.known: dict[str, tuple[float, int]] = {}

    def count(self, word: str) -> tuple[float, int]:
        """The best score and its piece count for ``word``, which has its mark.

        Of equally good ways, the one whose last piece is longest wins, at
        every place.  A character that is no piece itself may stand alone as
        an unknown one and counts as its UTF-8 bytes.
        """
        if word in self.known:
            return self.known[word]
        size = len(word)
        score, count = [0.0] + [-np.inf] * size, [0] * (size + 1)
        single, unknown = self.single, self.unknown
        done = 0

        def alone(end: int) -> None:
            """Let the character before ``end`` stand as an unknown one, after all pieces that end there."""
            char = word[end - 1]
            if char not in single and score[end - 1] + unknown > score[end]:
                score[end] = score[end - 1] + unknown
                count[end] = count[end - 1] + len(char.encode("utf-8", "surrogatepass"))

        for last, (length, value) in self.pieces.iter(word):
            end = last + 1
            while done < last:
                done += 1
                alone(done)
            before = end - length
            if score[before] + value > score[end]:
                score[end], count[end] = score[before] + value, count[before] + 1
        while done < size:
            done += 1
            alone(done)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[word] = score[size], count[size]
        return self.known[word]


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` and the ``score`` of the best segmentation.

    Words are separated by single spaces, and each begins with a mark that
    belongs to the vocabulary's pieces.  Null and empty texts have no tokens
    and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            for part in blocks(batch, 1):
                text = part.column(1).fill_null("")
                words = pc.split_pattern(text, " ")
                coded = words.flatten().dictionary_encode()
                found = [counter.count(MARK + word) for word in coded.dictionary.to_pylist()]
                table = np.array(found or [(0.0, 0)])
                each = table[coded.indices.to_numpy()] if len(coded) else np.zeros((0, 2))
                sums = np.vstack([np.zeros((1, 2)), np.cumsum(each, axis=0)])
                ends = words.offsets.to_numpy().astype(np.int64)
                totals = sums[ends[1:] - ends[0]] - sums[ends[:-1] - ends[0]]
                totals[pc.equal(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(totals[:, 1].astype(np.int64)), pa.array(totals[:, 0])],
                    ["doc_id", "n_tokens", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_tokens long, score double")
