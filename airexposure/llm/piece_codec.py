"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them again.

A text is normalised as the model asks and cut before each run of word marks, which no piece of
such a vocabulary crosses.  A word is cut further between characters that are neighbours in no
piece.  Each part starts as single characters.  Its agenda holds the adjacent pairs that form a
piece, ordered by the piece's score and then from left to right; the best pair is merged until none
is left.  Words and parts repeat, so a worker keeps those it has merged.  Every word merged anew is
also encoded by the sentencepiece library, many in one call; where the two differ, encoding fails
and names the word.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from airexposure.llm.frames import chunks, map_texts

MARK = "▁"  # stands for a space inside pieces
KEPT_WORDS = 600_000  # merged words a worker keeps, and as many parts; about 250 MB
WIDTHS = 8, 16, 32, 48  # most characters of words merged together; longer ones are merged on their own
NONE = np.iinfo(np.int64).max
CHUNK = 1_000_000  # characters encoded at a time
NEIGHBOURS = 1 << 20  # places for pairs of characters that are neighbours in a piece


class MergeCodec:
    """Ids of texts under one merge-type model file."""

    def __init__(self, model_file: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.crossing = any(MARK in piece.lstrip(MARK) for piece in self.ids)
        self.decimal = np.array([f"{i}," for i in ids], "S")
        self.known: dict[str, bytes] = {}  # ids of words, as 32-bit numbers
        self.known_parts: dict[str, bytes] = {}

        # Symbols are pieces, and characters that occur only inside pieces.  Number 0 is any other.
        self.symbols = ["", *dict.fromkeys([*self.ids, *"".join(self.ids)])]
        number = {symbol: k for k, symbol in enumerate(self.symbols)}
        self.id_of_symbol = np.array([self.ids.get(symbol, -1) for symbol in self.symbols])
        self.number_of_char = np.zeros(0x110000, np.int64)
        for symbol, k in number.items():
            if len(symbol) == 1:
                self.number_of_char[ord(symbol)] = k
        # Two pairs may share a place here; then some words are cut less than they could be.
        self.neighbours = np.zeros(NEIGHBOURS, bool)
        for piece in self.ids:
            chars = self.number_of_char[list(map(ord, piece))]
            self.neighbours[self._pair_place(chars[:-1], chars[1:])] = True
        # Pairs of symbols that form a piece: sorted keys, the piece's place by score, its number.
        place = {score: k for k, score in enumerate(sorted({sp.get_score(i) for i in plain}, reverse=True))}
        pairs = sorted((number[piece[:cut]] << 32 | number[piece[cut:]], place[sp.get_score(i)], number[piece])
                       for piece, i in self.ids.items() for cut in range(1, len(piece))
                       if piece[:cut] in number and piece[cut:] in number)
        self.pair, self.place, self.joined = (np.array(column, np.int64) for column in zip(*pairs))

    @staticmethod
    def _pair_place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 40_503 + right) % NEIGHBOURS

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pairs of symbols: place of the piece they form (NONE if none) and its number."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.place[at], NONE), self.joined[at]

    def merge_long(self, word: str) -> list[int]:
        """Symbols left of one word, by a heap of its adjacent pairs."""
        chars = self.number_of_char[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)]
        symbols, n, text = chars.tolist(), len(chars), self.symbols
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        places, joined = self.lookup(chars[:-1], chars[1:])
        agenda = [(place, i, i + 1, new) for i, (place, new) in enumerate(zip(places.tolist(), joined.tolist()))
                  if place != NONE]
        heapify(agenda)
        while agenda:
            _, left, right, new = heappop(agenda)
            if after[left] != right or min(symbols[left], symbols[right]) < 0 or (
                    text[symbols[left]] + text[symbols[right]] != text[new]):
                continue  # one of the two has been merged with another neighbour since
            symbols[left], symbols[right] = new, -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < n:
                    place, made = self.lookup(np.array([symbols[a]]), np.array([symbols[b]]))
                    if place[0] != NONE:
                        heappush(agenda, (int(place[0]), a, b, int(made[0])))
        return [symbol for symbol in symbols if symbol >= 0]

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of words.  The agendas of short words of like length advance together, one merge each a round."""
        found = {k: self._ids(word, self.merge_long(word)) for k, word in enumerate(words) if len(word) > WIDTHS[-1]}
        for least, width in zip((-1, *WIDTHS), WIDTHS):
            if own := [k for k, word in enumerate(words) if least < len(word) <= width]:
                found.update(zip(own, self.merge_short([words[k] for k in own], width)))
        return [found[k] for k in range(len(words))]

    def merge_short(self, words: list[str], width: int) -> list[tuple[int, ...]]:
        """Ids of words of at most ``width`` characters, from one table with a row for each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        # The last column stays empty, as the neighbour of a row's first and last symbol.
        columns = np.arange(width + 1)
        filled = columns < np.array(list(map(len, words)))[:, None]
        symbols = np.zeros(filled.shape, np.int64)
        symbols[filled] = self.number_of_char[codes]
        after, before = np.tile(columns + 1, (len(words), 1)), np.tile(columns - 1, (len(words), 1))
        places, joined = self.lookup(symbols, np.roll(symbols, -1, axis=1))
        rows = np.arange(len(words))
        while len(rows):
            left = places[rows].argmin(axis=1)  # the leftmost of the best
            more = places[rows, left] != NONE
            rows, left = rows[more], left[more]
            right, previous = after[rows, left], before[rows, left]
            following = after[rows, right]
            symbols[rows, left], symbols[rows, right], places[rows, right] = joined[rows, left], -1, NONE
            after[rows, left], before[rows, following] = following, left
            for a, b in ((previous, left), (left, following)):
                places[rows, a], joined[rows, a] = self.lookup(symbols[rows, a], symbols[rows, b])
        filled &= symbols >= 0
        ends, symbols = np.cumsum(filled.sum(axis=1)), symbols[filled]
        ids = self.id_of_symbol[symbols]
        odd = set(np.searchsorted(ends, np.flatnonzero(ids < 0), side="right").tolist())  # with characters outside the vocabulary
        ids, ends = ids.tolist(), ends.tolist()
        return [self._ids(word, symbols[start:end].tolist()) if k in odd else tuple(ids[start:end])
                for k, (word, start, end) in enumerate(zip(words, [0, *ends], ends))]

    def _ids(self, word: str, symbols: list[int]) -> tuple[int, ...]:
        out, at = [], 0
        for symbol in symbols:
            text = self.symbols[symbol] or word[at]
            at += len(text)
            if (known := self.ids.get(text)) is not None:
                out.append(known)
            elif self.bytes:
                out.extend(self.bytes[b] for b in text.encode())
            else:
                out.append(self.library.unk_id())
        return tuple(out)

    def merge_parts(self, words: list[str]) -> list[bytes]:
        """Ids of words, from those of their parts."""
        text = "".join(words)
        data, codes = text.encode(), np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars, ends = self.number_of_char[codes], np.cumsum(list(map(len, words)))
        starts = np.concatenate(([True], ~self.neighbours[self._pair_place(chars[:-1], chars[1:])], [True]))
        starts[ends] = True
        byte = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))  # where characters start
        return joined_ids(data, byte[starts], byte[ends], self.known_parts,
                          lambda parts: [array("i", ids).tobytes() for ids in self.merge(parts)])

    def _library_ids(self, words: list[str]) -> list[bytes | None]:
        """The library's ids of words as they stand inside a text; None where it can't be asked."""
        # It puts a mark before each text, so a word is given to it without its own first mark.
        asked = [word[1:].replace(MARK, " ") if word[0] == MARK else "" for word in words]
        return [array("i", ids).tobytes() if text else None
                for text, ids in zip(asked, self.library.encode(asked, num_threads=1))]

    def merge_checked(self, words: list[str]) -> list[bytes]:
        """Ids of words; an error if the library has others for one."""
        found = self.merge_parts(words)
        for word, ids, checked in zip(words, found, self._library_ids(words)):
            if checked is not None and ids != checked:
                raise ValueError(f"the library encodes {word!r} as {array('i', checked).tolist()}, "
                                 f"not {array('i', ids).tolist()}")
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an error if the library has others for a word."""
        normal = [self.library.normalize(text).encode() for text in texts]
        data, ends = b"".join(normal), np.cumsum(list(map(len, normal)), dtype=np.int64)
        starts = np.zeros(len(data) + 1, bool)
        starts[0] = starts[ends] = True
        if not self.crossing:
            own, (a, b, c) = np.frombuffer(data, np.uint8), MARK.encode()
            marks = np.flatnonzero((own[:-2] == a) & (own[1:-1] == b) & (own[2:] == c))
            starts[marks[np.diff(marks, prepend=-9) != 3]] = True  # the first of a run
        found = joined_ids(data, np.flatnonzero(starts), ends, self.known, self.merge_checked)
        return [np.frombuffer(ids, np.int32) for ids in found]


def joined_ids(data: bytes, cuts: np.ndarray, ends: np.ndarray, known: dict[str, bytes],
               merge: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """Ids of the texts that lie in ``data`` one after another, up to ``ends``.

    ``cuts`` are the bounds of their words.  Words that aren't ``known`` yet are merged, and kept there.
    """
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(known) > KEPT_WORDS:
        known.clear()
    found = list(map(known.get, distinct))
    if fresh := [word for word, ids in zip(distinct, found) if ids is None]:
        merged = merge(fresh)
        known.update(zip(fresh, merged))
        merged = iter(merged)
        found = [next(merged) if ids is None else ids for ids in found]
    ids = pa.array(found, pa.large_binary()).take(words.indices)
    lengths = pc.binary_length(ids).to_numpy()
    at = np.append(0, np.cumsum(lengths))[np.searchsorted(cuts, ends)].tolist()
    found = ids.buffers()[2].to_pybytes() if len(ids) else b""
    return [found[start:end] for start, end in zip([0, *at], at)]


@lru_cache(maxsize=2)
def codec(model_file: str) -> MergeCodec:
    return MergeCodec(model_file)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256 (UTF-8 of
    the text decoded from the ids) and n_corrected (always 0: no id is taken from the library).  A null text counts as empty and has no tokens.
    Repeated rows are encoded each on their own; further columns are ignored.  ``model_file`` must
    be readable on every executor.
    """
    def rows(doc_ids: list, texts: list[str]) -> dict:
        own = codec(model_file)
        out = {"doc_id": doc_ids, "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "n_corrected": []}
        for chunk in chunks(texts, CHUNK):
            for ids in own.encode(chunk):
                out["n_tokens"].append(len(ids))
                decimals = own.decimal[ids].tobytes().translate(None, b"\0")[:-1]
                out["ids_sha256"].append(hashlib.sha256(decimals).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(own.library.decode(ids).encode()).hexdigest())
                out["n_corrected"].append(0)
        return out

    return map_texts(docs, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, "
                           "n_corrected long", rows)
