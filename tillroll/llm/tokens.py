"""Token ids of texts, encoded word by word with a cache.

Words repeat far more than texts do, so each distinct word goes through the
tokenizer once and a text's ids are put together from its words' ids. That is
exact for tokenizers that never form a token across a single white space between two
other characters, which holds for both kinds read here: byte-level ones, where a
space opens the word after it, and those that drop white space.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 400_000  # about 80 MB in each Python worker
CHARS_AT_ONCE = 1 << 20
CLOSING = ".,;:!?*%&$#|)"
LETTERS = [x for x in map(chr, range(0x180)) if x.isalpha()]  # those of Latin scripts
_SPACED = re.compile(r"\s\s|^\s|\s$")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR.
    The text is sent along with the tasks, so executors need no such folder."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, ``end_id`` last. As in a
    plain call of the tokenizer, the name of a special token in a text is that token."""

    def __init__(self, spec: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.end = array("I", [end_id]).tobytes()
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.openings = {space: self._opening(space) for space in " \n"}
        self.letters = self._letters()
        self.is_plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)").fullmatch
        ascii_letters = string.ascii_letters.translate(self.letters)
        self.lowers = ascii_letters == string.ascii_letters.lower()
        self.alphabet = all(ord(x) in self.letters for x in string.ascii_letters) and (
            self.lowers or ascii_letters == string.ascii_letters
        )

    def _pieces(self, text: str) -> list[str]:
        """What the model gets to see of ``text``."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        split = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in split.pre_tokenize_str(text)] if split else [text]

    def _opening(self, space: str) -> tuple[bytes, str]:
        """What ``space`` before a word adds: ids of its own, and what it puts in front of the word."""
        _, *between, word = ["", *self._pieces(f"a{space}aa")]
        return b"".join(map(self._piece, between[1:])), word.removesuffix("aa")

    def _letters(self) -> dict[int, str]:
        """Letters that never part a word, by what the model sees in their place."""
        found = {}
        for letter in LETTERS:
            first, *words = self._pieces(f"a a{letter}a")
            start = self.openings[" "][1] + "a"
            if first == "a" and len(words) == 1 and words[0].startswith(start) and words[0].endswith("a"):
                found[ord(letter)] = words[0][len(start) : -1]
        return found

    def _piece(self, piece: str) -> bytes:
        return array("I", [x.id for x in self.model.tokenize(piece)]).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size > CHARS_AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        firsts, words, places, bounds = _distinct(split.values, split.offsets.to_numpy())
        found = list(map(self.known.get, words))
        unknown = [word for word, ids in zip(words, found) if ids is None]
        spaced = "" in unknown or _SPACED.search(" ".join(unknown)) or any(x[-1:].isspace() for x in firsts)
        if spaced:
            # next to a space stands another white space: such texts split elsewhere
            parts = [_LONE_SPACE.split(x) if _SPACED.search(x) else x.split(" ") for x in texts]
            ends = np.cumsum([0, *map(len, parts)])
            firsts, words, places, bounds = _distinct(pa.array(chain.from_iterable(parts), pa.large_string()), ends)
            found = list(map(self.known.get, words))
            unknown = [word for word, ids in zip(words, found) if ids is None]
        own = self._learn(unknown)
        found = [own[word] if ids is None else ids for word, ids in zip(words, found)]
        for first, start, end in zip(self._ids(firsts), bounds, bounds[1:]):
            yield first + b"".join(map(found.__getitem__, places[start:end])) + self.end
        # a part with white space at an end is only right where it was found
        self.known.update({x: ids for x, ids in own.items() if not _SPACED.search(x)} if spaced else own)
        if len(self.known) > CACHED_WORDS:  # the frequent words are those met first
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words after a space.

        Words of plain letters go straight to the model, and so do the lines' ends and
        beginnings that a single line break joins. Marks at the end of a word are tokens of
        their own, so "word," costs nothing more where "word" is known. Not so after a
        letter like İ, whose small form ends in an accent that the mark joins."""
        own: dict[str, bytes] = {}
        others = []
        for word in words:
            if (seen := self._seen(word)) is not None:
                if word not in own:
                    own[word] = self._after(" ", seen)
                continue
            lines = word.split("\n")
            ids = self._plain(" ", lines[0], own)
            for line in lines[1:]:
                ids = ids and (more := self._plain("\n", line, own)) and ids + more
            if ids:
                own[word] = ids
            else:
                others.append(word)
        ended = [(x, stem) for x in others if (stem := x.rstrip(CLOSING)) != x and stem[-1:].lower()[-1:].isalpha()]
        new = list({stem for _, stem in ended}.union(others).difference(x for x, _ in ended).difference(self.known, own))
        own.update(zip(new, self._ids([" " + x for x in new])))
        for word, stem in ended:
            own[word] = (own.get(stem) or self.known[stem]) + self._mark(word[len(stem) :])
        if len(self.marks) > 10_000:
            self.marks = {}
        return own

    def _plain(self, space: str, word: str, own: dict[str, bytes]) -> bytes | None:
        """The ids of a word of plain letters, with marks at its end, after ``space``;
        None for other words. The ids without the marks are kept in ``own``."""
        stem = word.rstrip(CLOSING)
        if not stem or ord(stem[-1]) not in self.letters:
            return None
        key = stem if space == " " else f" {space}{stem}"  # no part of a text begins with a space
        ids = own.get(key) or self.known.get(key)
        if ids is None:
            if (seen := self._seen(stem)) is None:
                return None
            ids = own[key] = self._after(space, seen)
        return ids if stem == word else ids + self._mark(word[len(stem) :])

    def _seen(self, word: str) -> str | None:
        """What the model sees in place of a word of plain letters; None for other words."""
        if self.alphabet and word.isascii():
            return (word.lower() if self.lowers else word) if word.isalpha() else None
        return word.translate(self.letters) if self.is_plain(word) else None

    def _after(self, space: str, seen: str) -> bytes:
        before, front = self.openings[space]
        return before + self._piece(front + seen)

    def _mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            self.marks[mark] = self._ids([mark])[0]
        return self.marks[mark]


def _distinct(parts: pa.Array, bounds: np.ndarray) -> tuple[list[str], list[str], list[int], list[int]]:
    """The first part of each text, the distinct ones of all other parts, the place of
    each other part among these, and the bounds of the texts in the places."""
    first = np.zeros(len(parts), bool)
    first[bounds[:-1]] = True
    others = parts.filter(pa.array(~first)).dictionary_encode()
    words = others.dictionary.to_numpy(zero_copy_only=False).tolist()
    places = others.indices.to_numpy().tolist()
    return parts.filter(pa.array(first)).to_pylist(), words, places, (bounds - np.arange(len(bounds))).tolist()


@lru_cache(maxsize=1)
def encoder(spec: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a Python worker, so its cache stays warm."""
    return Encoder(spec, end_id)
