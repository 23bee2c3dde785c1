"""Exact byte-pair encoding in linear time, and decoding.

Byte-pair encoding merges the pair of lowest rank again and again.  The same
tokens can be found left to right: a sequence of tokens is the encoding exactly
if every two neighbours are *compatible*, that is, if merging could never have
joined symbols across their border.  So the encoder takes the longest token
that starts at a position (found for all positions by one Aho-Corasick pass),
checks it against the previous token, tries shorter tokens where they do not
fit, and goes back a step where none fits.  A position that has failed once is
never tried again, which bounds the work by the length of the word.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplyweave.llm.common import map_batches, map_in_arrow, slices

#: Unicode white space, which the vocabulary drops.
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
#: Control characters that ``str.split`` takes for white space and Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Beyond these letters, Unicode versions may differ on what a letter is.
LATIN = regex.compile("[\\x00-\u024f]*")
WORD_END = "</w>"
#: The last symbol of a word is a symbol of its own, this far from the same symbol elsewhere.
END_SHIFT = 0x1000
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 100_000
NEVER = 1 << 60


@cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """The tables of a word-level byte-pair vocabulary, from the text of its JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        self.rules = Tokenizer.from_str(source)
        model = spec["model"]
        ids = model["vocab"]
        self.words = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"][0]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.made_at = [-1] * len(self.tokens)
        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (ids[left], ids[right]), ids[left + right]
            self.rank_of_pair[pair] = rank
            if self.parts[made] is None:
                self.parts[made], self.made_at[made] = pair, rank


class Encoder(dict):
    """Maps a run of text without white space to the bytes of its token ids (32-bit, little-endian).

    It remembers what it has encoded; :meth:`tidy` bounds its size.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.v = vocabulary
        self.piece = regex.compile(vocabulary.words)
        self.rules = vocabulary.rules
        self.marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        self.known = known = {}
        for i, token in enumerate(vocabulary.tokens):
            symbols = self._symbols(token.removesuffix(WORD_END), token.endswith(WORD_END))
            parts = vocabulary.parts[i]
            single = len(symbols) == 1
            if single or parts and self._compatible(*parts, vocabulary.made_at[i]):
                known[symbols] = i
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        self.length = {i: len(s) for s, i in known.items()}
        self.shorter = {i: next((known[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in known), -1) for s, i in known.items()}

    @staticmethod
    def _symbols(text: str, ends: bool) -> str:
        return text[:-1] + chr(ord(text[-1]) + END_SHIFT) if ends and text else text

    def _compatible(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge before rank ``until`` joins the end of ``left`` with the start of ``right``.

        Takes both tokens apart, latest merge first, and looks at each pair of
        symbols that once stood side by side at the border.  ``used_left`` and
        ``used_right`` are the ranks at which they were merged away from it.
        """
        v = self.v
        used_left = used_right = until
        while True:
            rank = v.rank_of_pair.get((left, right), NEVER)
            if rank < used_left and rank <= used_right and rank < until:
                return False
            if v.made_at[left] > v.made_at[right]:
                used_left, left = v.made_at[left], v.parts[left][1]
            elif v.made_at[right] >= 0:
                used_right, right = v.made_at[right], v.parts[right][0]
            else:
                return True

    def _merge(self, symbols: str) -> list[int]:
        """Token ids of one word, given as symbols."""
        whole = self.known.get(symbols)
        if whole is not None:
            return [whole]
        longest = [-1] * (len(symbols) + 1)
        # Matches come by their end, so the last one that starts at a position is the longest there.
        for end, (token, length) in self.automaton.iter(symbols):
            longest[end + 1 - length] = token
        lengths, shorter, fits = self.length, self.shorter, self.fits
        found: list[int] = []
        failed: set[int] = set()
        at, token, last = 0, longest[0], -1
        while at < len(symbols):
            while token >= 0:
                if at + lengths[token] not in failed:
                    if last < 0:
                        break
                    fit = fits.get((last, token))
                    if fit is None:
                        fit = fits[last, token] = self._compatible(last, token)
                    if fit:
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at += lengths[token]
                last, token = token, longest[at]
            else:
                if not found:
                    raise ValueError("the vocabulary lacks a symbol of the text")
                failed.add(at)
                token = found.pop()
                at -= lengths[token]
                last = found[-1] if found else -1
        return found

    def _pieces(self, text: str) -> list[str]:
        """Normalise text and cut it into words, each as the symbols of its bytes."""
        if text.isascii() and text.isprintable():
            return self.piece.findall(text.lower())
        if not LATIN.fullmatch(text):
            normal = self.rules.normalizer.normalize_str(text)
            return [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]
        symbols = byte_symbols()
        return [
            "".join([symbols[b] for b in piece.encode()])
            for piece in self.piece.findall(unicodedata.normalize("NFC", text).lower())
        ]

    def __missing__(self, run: str) -> bytes:
        found = b""
        for part in self.marks.split(run) if self.marks and self.marks.search(run) else [run]:
            if part in self.v.special:
                found += np.int32(self.v.special[part]).tobytes()
                continue
            for piece in self._pieces(part):
                ids = self.words.get(piece)
                if ids is None:
                    ids = self.words[piece] = array("i", self._merge(self._symbols(piece, True))).tobytes()
                found += ids
        self[run] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, SPACE.split(text) if SEPARATORS.search(text) else text.split()))

    def tidy(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.fits) > REMEMBERED:
            self.fits.clear()


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs``: the token ids of the whole ``text``.

    The vocabulary file, a few megabytes, is read by the caller's process and
    travels with the tasks.  Each task has an encoder of its own, so that no
    idle worker keeps one.  Null and empty texts have no tokens.
    """
    source = _read(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(source))
        for batch in slices(batches, 256):
            found = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            encoder.tidy()
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return map_in_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded`` to ``(doc_id, ids)``: the strings of the tokens, joined by single spaces.

    All token strings lie in one buffer; an offset table says where each starts,
    so a whole batch is decoded by one gather.
    """
    tokens = [f"{t} ".encode() for t in Vocabulary(_read(vocabulary_path)).tokens]
    buffer, offset = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([0, *map(len, tokens)])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(1)
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        size = offset[ids + 1] - offset[ids]
        ends = np.cumsum(size)
        chars = buffer[np.arange(ends[-1] if len(ends) else 0) + np.repeat(offset[ids] - (ends - size), size)]
        bounds = np.r_[0, ends][np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]]
        keep = np.ones(len(chars), dtype=bool)
        filled = np.diff(bounds) > 0
        keep[bounds[1:][filled] - 1] = False  # the space after the last token
        starts = bounds - np.r_[0, np.cumsum(filled)]
        text = pa.StringArray.from_buffers(len(lists), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(chars[keep]))
        return pa.RecordBatch.from_arrays([*batch.columns, text], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded string", rows=64)
