"""N-best segmentations of text into the pieces of a SentencePiece vocabulary.

A word and its pieces form a lattice. A forward pass finds the best score of
every prefix; these scores are exact estimates of what a partial segmentation
still costs, so a search from the end of the word that follows them (A*) finds
the best, second best and further segmentations without detours. Pieces never
cross a space, so words are segmented on their own. The best segmentations of a
text differ only in the few words with the cheapest alternatives: these are
searched, and all others take the best way back along their forward scores,
which is remembered.

Byte-pair vocabularies store merge ranks, not probabilities. A piece's score
is therefore the logarithm of a Zipf distribution over the ranks.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import re
from array import array
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Segmentations given per text.
BEST = 3
_LETTER = r"[^\W\d_¹²³]"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Also parts letters from other characters.
_LETTERS_OR_NOT = re.compile(rf"{SPACE}*(?:{_LETTER}+|(?:(?!{_LETTER})[^{SPACE}])+)|{SPACE}+")
_MIXED = re.compile(rf"{_LETTER}(?!{_LETTER}).|(?!{_LETTER})[^{SPACE}]{_LETTER}", re.S)
#: Stands for a space mark that is part of the text itself.
_OWN_MARK = "\ue000"
_REMEMBERED = 300_000


class Segmentation(NamedTuple):
    score: float
    ids: bytes  # little-endian unsigned 32-bit integers


class PieceLattice:
    """Segments texts with the vocabulary of a SentencePiece model file."""

    def __init__(self, path: str, best: int = BEST) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.best = best
        texts: list[bytes] = []
        self.pieces: dict[str, tuple[float, tuple[int, ...]]] = {}
        self.byte_ids: dict[int, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                self.pieces[piece] = (-math.log(2 + i), (i,))
                texts.append(piece.replace(SPACE, " ").encode())
        self.texts = np.array(texts, object)
        self.byte_score = -2 * math.log(2 + len(texts))
        self._longest = max(map(len, self.pieces))
        # The pieces as a tree: by character the score of the piece that ends
        # there, if one does, and the same for the characters that may follow.
        self._tree: dict[str, list] = {}
        for piece, (score, _) in self.pieces.items():
            self._add_to_tree(piece, score)
        # Where no piece joins letters with other characters, neither does a unit:
        # smaller units recur more often.
        self.unit = _WORD if any(map(_MIXED.search, self.pieces)) else _LETTERS_OR_NOT
        # By unit: the best ids and score, and what the second best loses.
        self._known: dict[str, tuple[bytes, float, float]] = {}
        self._characters: set[str] = set()

    def _add_to_tree(self, piece: str, score: float) -> None:
        following = self._tree
        for character in piece:
            node = following.setdefault(character, [None, {}])
            following = node[1]
        node[0] = score

    def _learn_characters(self, text: str) -> None:
        """Spell characters that are no pieces in bytes, as pieces of their own."""
        for character in set(text) - self._characters:
            self._characters.add(character)
            if character not in self.pieces:
                own = (SPACE if character == _OWN_MARK else character).encode("utf-8", "replace")
                score = self.byte_score * len(own)
                self.pieces[character] = score, tuple(self.byte_ids[b] for b in own)
                self._add_to_tree(character, score)

    def _forward(self, unit: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second best score of every prefix, and where the last piece
        of its best segmentation starts."""
        n, longest = len(unit), self._longest
        first, second, back = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1), [0] * (n + 1)
        for start in range(n):
            before, following = first[start], self._tree
            for end, character in enumerate(unit[start : start + longest], start + 1):
                if character not in following:
                    break
                score, following = following[character]
                if score is not None:
                    total, best = before + score, first[end]
                    if total > best:
                        other = second[start] + score
                        second[end] = best if best > other else other
                        first[end], back[end] = total, start
                    elif total > second[end]:
                        second[end] = total
        return first, second, back

    def _learn_unit(self, unit: str) -> None:
        """Follow the forward scores back along the best segmentation."""
        first, second, back = self._forward(unit)
        at, parts = len(unit), []
        while at:
            parts.append(self.pieces[unit[back[at] : at]][1])
            at = back[at]
        ids = array("I", itertools.chain.from_iterable(reversed(parts)))
        self._known[unit] = ids.tobytes(), first[-1], first[-1] - second[-1]

    def unit_segmentations(self, unit: str, wanted: int) -> list[Segmentation]:
        """The best ``wanted`` segmentations of one word, best first; ties in a fixed order.

        Every open hypothesis stands for segmentations of its own, the best of
        which has exactly the estimated score. So no more hypotheses need to
        stay open than segmentations are still wanted.
        """
        self._learn_characters(unit)
        forward, _, _ = self._forward(unit)
        # Estimate, position, score of what lies behind it, and its ids as nested pairs.
        open_: list[tuple[float, int, float, tuple]] = [(forward[-1], len(unit), 0.0, ())]
        out: list[Segmentation] = []
        while open_:
            _, at, behind, chain = open_.pop(0)
            if not at:
                ids = array("I")
                while chain:
                    own, chain = chain
                    ids.extend(own)
                out.append(Segmentation(behind, ids.tobytes()))
                continue
            for start in range(max(0, at - self._longest), at):
                if piece := self.pieces.get(unit[start:at]):
                    total = behind + piece[0]
                    open_.append((total + forward[start], start, total, (piece[1], chain)))
            open_.sort(key=itemgetter(0), reverse=True)
            del open_[wanted - len(out) :]
        return out

    def encode(self, text: str) -> list[Segmentation]:
        """The best segmentations of a whole text, best first."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        marked = SPACE + text.replace(SPACE, _OWN_MARK).replace(" ", SPACE)
        known, units = self._known, self.unit.findall(marked)
        try:
            found = [known[u] for u in units]
        except KeyError:
            self._learn_characters(marked)
            for unit in set(units).difference(known):
                self._learn_unit(unit)
            found = [known[u] for u in units]
        ids, scores, losses = zip(*found)
        # Only the words with the smallest losses can differ in the best few.
        limit = heapq.nsmallest(self.best - 1, losses)[-1] if self.best > 1 else -math.inf
        near = [at for at, loss in enumerate(losses) if loss <= limit]
        near = sorted(near, key=losses.__getitem__)[: self.best - 1]
        options = {at: self.unit_segmentations(units[at], self.best) for at in near}
        choices: list[tuple[float, dict[int, int]]] = [(0.0, {})]
        for at in near:
            choices = heapq.nsmallest(
                self.best,
                [
                    (loss + options[at][0].score - option.score, {**chosen, at: k})
                    for loss, chosen in choices
                    for k, option in enumerate(options[at])
                ],
                key=itemgetter(0),
            )
        top, out = sum(scores), []
        for loss, chosen in choices:
            own = list(ids)
            for at, k in chosen.items():
                own[at] = options[at][k].ids
            out.append(Segmentation(top - loss, b"".join(own)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for."""
        data = b"".join(self.texts[np.frombuffer(ids, "<u4")].tolist())
        return data.decode("utf-8", "replace")[1:]


@functools.cache
def piece_lattice(path: str, best: int = BEST) -> PieceLattice:
    """The lattice of this worker process, shared by all its tasks."""
    return PieceLattice(path, best)


def segment_documents(documents: DataFrame, model: str, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring segmentations of every whole text.

    Columns: ``doc_id``, ``segmentations`` (array of ``score`` and ``ids`` as
    little-endian unsigned 32-bit integers, best first) and ``restored``
    (whether decoding the best one gives the text back). Null text counts as empty; an
    empty text is a single space mark. Private-use character U+E000 is reserved.
    """

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(model, best)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                found = [lattice.encode(t) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "segmentations": [[s._asdict() for s in own] for own in found],
                        "restored": [lattice.decode(own[0].ids) == t for own, t in zip(found, part["text"])],
                    }
                )

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        segment, "doc_id long, segmentations array<struct<score:double,ids:binary>>, restored boolean"
    )
