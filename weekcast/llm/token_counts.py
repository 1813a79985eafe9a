"""Token counts under a unigram vocabulary, computed once per shared word beginning.

The distinct words of a batch form a trie. The score of the best
segmentation that ends at a trie node depends on the path to the node
alone, so a depth-first walk computes it once for all words below. Sorted
words are such a walk: each keeps the scores of the beginning that it
shares with the word before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"  # stands for the blank before a word
UNKNOWN = 10.0  # how much less than the rarest piece a character without one scores
MEMO = 500_000  # words whose count a task remembers


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log-probabilities that fall with their rank.

    Vocabularies list pieces by merge order, most frequent first; Zipf's
    law turns the rank into a probability. Control and byte pieces are
    left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {piece: -math.log(r + 1) - total for r, piece in enumerate(pieces)}  # all below 0


def piece_ends(pieces: dict[str, float]) -> dict[str, float | None]:
    """Scores of the pieces, and None for what only ends a longer piece."""
    ends: dict = {piece[i:]: None for piece in pieces for i in range(1, len(piece))}
    return ends | pieces


def word_token_counts(words: list[str], ends: dict[str, float | None]) -> dict[str, int]:
    """Tokens in the best segmentation of every word (ties: the fewest tokens).

    ``ends`` comes from ``piece_ends``. A character that no piece covers
    stands for its UTF-8 bytes.
    """
    worst = min((x for x in ends.values() if x is not None), default=0.0) - UNKNOWN
    found, last, get = {}, "", ends.get
    scores, counts = [0.0], [0]  # of the best segmentation, by length of the beginning
    for word in sorted(set(words)):
        path = MARK + word
        shared = 0
        for x, y in zip(path, last, strict=False):
            if x != y:
                break
            shared += 1
        del scores[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(path) + 1):
            size = len(path[end - 1].encode("utf-8", "replace"))
            top, tokens = scores[end - 1] + worst * size, counts[end - 1] + size
            for begin in range(end - 1, -1, -1):
                weight = get(path[begin:end], 0)
                if weight == 0:
                    break  # no piece ends like this, nor with more before it
                if weight is not None:
                    score = scores[begin] + weight
                    if score > top or score == top and counts[begin] + 1 < tokens:
                        top, tokens = score, counts[begin] + 1
            scores.append(top)
            counts.append(tokens)
        found[word], last = counts[-1], path
    return found


def count_tokens(text: Column, pieces: dict[str, float]) -> Column:
    """``n_words`` and ``n_tokens`` of whole texts; a NULL or empty text has none.

    Words are separated by white space and tokenized one by one.
    """
    shared = SparkContext.getOrCreate().broadcast(piece_ends(pieces))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                words = [(t or "").split() for t in texts[at:at + 500]]
                if len(known) > MEMO:
                    known.clear()
                known.update(word_token_counts(list({w for own in words for w in own} - known.keys()), shared.value))
                rows += [(len(own), sum(map(known.__getitem__, own))) for own in words]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return count(text)
