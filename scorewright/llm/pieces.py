"""A unigram piece model over the vocabulary of a SentencePiece file.

The file's pieces come in order of rank; a piece's probability follows Zipf's law on
that rank. Nothing is trained. A text starts with an added space, and pieces hold spaces as
spaces (the file writes them as ``▁``, which in a text is just another character).

A text is cut into units: a run of letters and digits, or a run of other characters,
each with the spaces before it. Pieces that cross such a cut are not used (one in the
public 32k vocabulary), so units can be segmented one by one.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass
from functools import cached_property

UNIT = re.compile(" *(?:[^\\W_]+|(?:[^\\w ]|_)+)| +")


@dataclass(frozen=True)
class PieceModel:
    """Pieces with their ids and log probabilities; ``byte_ids`` spell what no piece covers."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    longest: int
    unknown: float  # score of a character that no piece covers

    @cached_property
    def starts(self) -> dict[str, float]:
        """The score of each piece, and minus infinity for a string that only begins longer ones: a search ends where none goes on."""
        return {p[:k]: -math.inf for p in self.scores for k in range(1, len(p))} | self.scores

    def spell(self, piece: str) -> list[int]:
        """The id of a piece, or the ids of its bytes."""
        i = self.ids.get(piece)
        return [i] if i is not None else [self.byte_ids[b] for b in piece.encode()]


def load_pieces(path: str | None = None) -> PieceModel:
    """Read the SentencePiece model file at ``path`` (default: ``piece_bpe_32k.model`` in TOKENIZER_DIR)."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = range(sp.vocab_size())
    byte_ids = tuple(i for i in every if sp.is_byte(i))
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary must hold the 256 byte pieces")
    normal = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    ids = {p: i for i in normal if UNIT.fullmatch(p := sp.id_to_piece(i).replace("▁", " "))}
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    scores = {p: -math.log(r) - total for r, p in enumerate(ids, 1)}
    return PieceModel(ids, scores, byte_ids, max(map(len, ids)), min(scores.values()) - 10)


def units(text: str | None) -> list[str]:
    """Cut a text into its units; null and empty texts have none."""
    return UNIT.findall(" " + text) if text else []


def best_path(unit: str, model: PieceModel) -> list[int]:
    """Ids of the most probable segmentation of one unit; of equal ones, the longest last piece."""
    n, get = len(unit), model.starts.get
    score, back = [0.0] + [-math.inf] * n, [0] * (n + 1)
    for start in range(n):
        here, end = score[start], start + 1
        s = get(unit[start:end])
        if s is None or s == -math.inf:  # the character is no piece
            if here + model.unknown > score[end]:
                score[end], back[end] = here + model.unknown, start
        while s is not None:
            if here + s > score[end]:  # of equal paths the earlier start stays
                score[end], back[end] = here + s, start
            end += 1
            s = get(unit[start:end]) if end <= n else None
    spans, end = [], n
    while end:
        spans.append(unit[back[end]:end])
        end = back[end]
    return [i for p in reversed(spans) for i in model.spell(p)]
