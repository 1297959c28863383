"""Token ids of many texts, with the ids of known words remembered.

Byte-pair encoding is slow on words it has not met, and text is mostly words
it has. A piece of text between two white spaces always gets the same ids, so
an encoder keeps the ids of the pieces and words it has met and asks the
tokenizer for new words only. This holds for vocabularies that drop white
space and mark the end of a word with ``</w>``, which the encoder checks.

Many words occur once. An encoder therefore remembers in two generations: what
is used again moves to the younger one, and when that is full, the older one
goes. A task forgets all words at its end, so idle workers hold none.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How the vocabulary splits lower-case text into words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters that can count as white space and do not for the tokenizer.
_CONTROL = r"[\x1c-\x1f]"
#: Entries of a generation; four generations take up to 150 MB.
_REMEMBERED = 250_000


class _Memory:
    """Ids by text, in two generations."""

    def __init__(self) -> None:
        self.young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def make_room(self) -> None:
        """Drop the older generation if the younger one is full."""
        if len(self.young) > _REMEMBERED:
            self.young, self._old = {}, self.young

    def unknown(self, texts: list[str]) -> list[str]:
        """Those of ``texts`` in neither generation; the others are young again."""
        young, old, out = self.young, self._old, []
        for text in texts:
            if text not in young:
                if text in old:
                    young[text] = old[text]
                else:
                    out.append(text)
        return out


class WordEncoder:
    """Encodes texts with the tokenizer stored in ``path``, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        if not self._ends.any():
            raise ValueError(f"{path} does not mark the ends of words")
        marks = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._odd = "|".join([_CONTROL, *marks])
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words."""
        self._pieces, self._words = _Memory(), _Memory()

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        known = self._words.young
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            encoded = self._tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(encoded[0].ids, "<u4")
            ends = ((np.flatnonzero(self._ends[ids]) + 1) * 4).tolist()
            if len(ends) != len(part):  # a word the tokenizer splits in another way
                known.update((w, self._whole(w)) for w in part)
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends):
                known[word] = data[start:end]
                start = end

    def _learn_pieces(self, pieces: list[str]) -> None:
        self._words.make_room()
        split = []
        for piece in pieces:
            if piece.isascii():
                lower = piece.lower()
            else:  # the tokenizer lower-cases character by character
                lower = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            split.append([lower] if lower.isalpha() and lower.isascii() else _WORD.findall(lower))
        self._learn_words(self._words.unknown(list({w for words in split for w in words})))
        known, words = self._pieces.young, self._words.young
        for piece, own in zip(pieces, split):
            known[piece] = words[own[0]] if len(own) == 1 else b"".join([words[w] for w in own])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        The texts are split and their ids joined as Arrow columns, so that only
        distinct pieces are looked up here. Texts come in batches of some MB.
        """
        self._pieces.make_room()
        odd = pc.match_substring_regex(texts, self._odd).to_numpy(zero_copy_only=False).nonzero()[0].tolist()
        pieces = pc.ascii_split_whitespace(texts)
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn_pieces(self._pieces.unknown(distinct))
        known = self._pieces.young
        ids = pa.array([known[p] for p in distinct], pa.large_binary()).take(coded.indices)
        # The ids of all texts now lie one after the other in one buffer.
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, "<i8")[pieces.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        joined = [data[start:end] for start, end in zip(ends, ends[1:])]
        for k in odd:
            joined[k] = self._whole(texts[k].as_py())
        return joined


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process. Its tasks share the tokenizer; each
    calls :meth:`WordEncoder.forget` at its end."""
    return WordEncoder(path)
