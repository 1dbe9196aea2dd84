"""Token ids of whole texts, encoding recurring units of text once.

Byte-level tokenizers never join a word to the white space after it, so a text may be
cut before any single space or line feed that stands between two other characters: the
ids of the units, put together, are the ids of the text.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, compress, islice

import numpy as np

_TWO_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_JOINABLE = re.compile(r"[ \n]\S+")
LONGEST_KEPT = 256
JOINED = 50

#: Encodes strings: all their ids as unsigned 32-bit integers, where each string's begin and how many it has.
EncodeMany = Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def units_of(text: str) -> list[str]:
    """The text's units; all but the first begin with a line feed or have lost the space before them."""
    if text[:1].isspace() or text[-1:].isspace() or _TWO_SPACES.search(text):
        return _CUT.split(text)
    return text.replace("\n", " \n").split(" ")


def spelled(unit: str) -> str:
    """A later unit with the space that it has lost."""
    return unit if unit[:1] == "\n" else " " + unit


def gathered(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `ids` that begin at `starts` and are `sizes` long, one after another."""
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Ids of texts by way of their units.

    `encode_many` encodes a list of strings.  Units are numbered as they are met, and the ids of all units of a call are
    gathered by number at once.  When more than 2 x `limit` units are remembered, the `limit` used most stay; older uses count less.
    """

    def __init__(self, encode_many: EncodeMany, limit: int = 350_000):
        self._encode_many, self._limit = encode_many, limit
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__  # a new unit gets the next number
        self.forget()

    def forget(self) -> None:
        """Give back the memory of all units."""
        self._numbers.clear()
        self._ids = np.zeros(0, "<u4")
        self._starts, self._sizes, self._uses = (np.zeros(0, np.int64) for _ in range(3))

    def _forget_rare(self) -> None:
        units = list(self._numbers)
        most_used = np.sort(np.argsort(-self._uses, kind="stable")[: self._limit])
        kept = np.array([i for i in most_used.tolist() if len(units[i]) <= LONGEST_KEPT], np.int64)
        sizes, uses = self._sizes[kept], self._uses[kept] // 2
        ids = gathered(self._ids, self._starts[kept], sizes)
        self.forget()
        self._numbers.update(zip(map(units.__getitem__, kept.tolist()), range(len(kept))))
        self._ids, self._starts, self._sizes, self._uses = ids, np.cumsum(sizes) - sizes, sizes, uses

    def _learn(self, units: list[str]) -> None:
        ids, starts, sizes = self._encode_many(list(map(spelled, units)))
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, ids])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; the empty text has none."""
        split = [units_of(text) for text in texts]
        heads, head_starts, head_sizes = self._encode_many([units.pop(0) for units in split])
        if len(self._numbers) > 2 * self._limit:
            self._forget_rare()
        known, n_units = len(self._numbers), np.array([len(units) for units in split], np.int64)
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), np.int64, n_units.sum())
        del split
        self._learn(list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1])
        self._uses = np.bincount(numbers, minlength=len(self._numbers)) + np.pad(self._uses, (0, len(self._numbers) - known))
        sizes = self._sizes[numbers]
        ids = gathered(self._ids, self._starts[numbers], sizes)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(n_units)].tolist()
        return [
            np.concatenate([heads[at : at + size], ids[start:end]])
            for at, size, start, end in zip(head_starts.tolist(), head_sizes.tolist(), [0, *ends], ends)
        ]


def library_encoder(definition: str) -> EncodeMany:
    """`encode_many` by the tokenizers library, for a byte-level vocabulary in its JSON format.

    Units are joined for the call, as the library spends as long on starting a text as on
    encoding a word; the ids are cut again where a token begins with a space or line feed.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; threads would only add work
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    begins_unit = np.zeros(max(vocabulary.values()) + 1, bool)
    begins_unit[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True

    def encoded(strings: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def encode_many(units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joinable = np.fromiter(map(bool, map(_JOINABLE.fullmatch, units)), bool, len(units))
        plain, other = list(compress(units, joinable)), encoded(list(compress(units, ~joinable)))
        joined = encoded(["".join(plain[at : at + JOINED]) for at in range(0, len(plain), JOINED)])
        ids = np.fromiter(chain.from_iterable(joined), "<u4")
        starts, sizes = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        starts[joinable] = np.flatnonzero(begins_unit[ids])
        sizes[joinable] = np.diff(starts[joinable], append=len(ids))
        sizes[~joinable] = list(map(len, other))
        starts[~joinable] = len(ids) + np.cumsum(sizes[~joinable]) - sizes[~joinable]
        return np.concatenate([ids, np.fromiter(chain.from_iterable(other), "<u4")]), starts, sizes

    return encode_many


@functools.lru_cache(maxsize=2)
def shared_encoder(make: Callable[[str], EncodeMany], definition: str) -> TextEncoder:
    """The text encoder for a tokenizer definition, kept with its units between the tasks of one worker."""
    return TextEncoder(make(definition))
