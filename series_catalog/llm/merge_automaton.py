"""Byte-pair encoding and decoding by a token automaton compiled from the merges.

The automaton's states are the tokens: being in state `t` means that the text
read so far ends in `t`.  It starts with the 256 byte tokens, between which every
arc exists.  Each merge then adds one gadget: the new token's state, entered
where its left part was and left where its right part was, while the arcs that
the merge makes impossible disappear.  Every arc sequence that is left spells the
one encoding of its text.  The full arc table would have a cell for every pair of
tokens, so a cell is worked out from the gadgets when a text first needs it.

Encoding walks a pre-split word from left to right along the arcs.  Decoding emits the arcs' labels.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from series_catalog.llm.text_arrays import map_batches, slices
from series_catalog.llm.token_ids import EncodeMany, shared_encoder

MOST_ARCS = 300_000
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Labels:
    """Byte strings by number, put together for whole arrays of numbers."""

    def __init__(self, labels: list[bytes]):
        self._data = np.frombuffer(b"".join(labels), np.uint8)
        self._sizes = np.array([len(x) for x in labels], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def emit(self, numbers: np.ndarray) -> bytes:
        sizes = self._sizes[numbers]
        ends = np.cumsum(sizes)
        at = np.repeat(self._starts[numbers] - ends + sizes, sizes)
        at += np.arange(len(at))
        return self._data[at].tobytes()


class MergeAutomaton:
    """Encoder and decoder for a byte-level vocabulary in the tokenizers library's JSON format.

    Strings of added tokens become those tokens wherever they occur in a text.
    Raises ValueError for settings that would need another method: a normalizer, a prefix
    space, tokens that no merge makes, or added tokens that hold spaces or strip them.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level vocabularies are supported")
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"] for x in spec["added_tokens"]):
            raise ValueError("added tokens may not hold or strip spaces")
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        ids = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        self._ids, self._added = ids, added
        self._longest = max(map(len, ids))
        self._merged: dict[tuple[int, int], int] = {}
        self._gadgets: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (bytes(byte_of[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self._merged[ids[left], ids[right]] = rank
            self._gadgets.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        if len(self._gadgets) + len(letters) != len(ids):
            raise ValueError("every token longer than a byte needs a merge")
        self._arcs: dict[int, bool] = {}
        self._sizes = {i: len(token) for token, i in ids.items()}
        self._shorter = {}  # by token: the longest token that it starts with
        for token, i in ids.items():
            for end in range(len(token) - 1, 0, -1):
                if token[:end] in ids:
                    self._shorter[i] = ids[token[:end]]
                    break
        names = {**{i: token for token, i in ids.items()}, **{i: token.encode() for token, i in added.items()}}
        size = max(names) + 1
        self._labels = Labels([names.get(i, b"") for i in range(size)])
        self._numbers = Labels([b"%d," % i for i in range(size)])
        self._split = regex.compile(_WORD)
        self._cut = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def _arc(self, left: int, right: int) -> bool:
        """Whether `right` may follow `left`: no merge joins the parts that meet between them before others use them up."""
        never = len(self._merged)
        left_end = right_end = never
        while True:
            rank = self._merged.get((left, right), never)
            if rank < left_end and rank <= right_end and rank < never:
                return False
            born_left, _, tail = self._gadgets.get(left, (-1, 0, 0))
            born_right, head, _ = self._gadgets.get(right, (-1, 0, 0))
            if born_left < 0 and born_right < 0:
                return True
            if born_left >= born_right:
                left, left_end = tail, born_left
            else:
                right, right_end = head, born_right

    def forget(self) -> None:
        """Give back the memory of all arcs; they are worked out again when needed."""
        self._arcs.clear()

    def _follows(self, left: int, right: int) -> bool:
        key = left << 32 | right
        fits = self._arcs.get(key)
        if fits is None:
            if len(self._arcs) > MOST_ARCS:
                self._arcs.clear()
            fits = self._arcs[key] = self._arc(left, right)
        return fits

    def _longest_at(self, word: bytes, begin: int) -> int:
        """The longest token that the rest of the word starts with."""
        end = min(len(word), begin + self._longest)
        while (token := self._ids.get(word[begin:end])) is None:
            end -= 1
        return token

    def _encode_word(self, word: bytes) -> list[int]:
        """Follow the arcs, the longest token first; positions that lead nowhere are tried once."""
        sizes, shorter = self._sizes, self._shorter
        path: list[int] = []
        dead: set[int] = set()
        begin, token = 0, self._longest_at(word, 0)
        while True:
            end = begin + sizes[token]
            if end not in dead and (not path or self._follows(path[-1], token)):
                path.append(token)
                if end == len(word):
                    return path
                begin, token = end, self._longest_at(word, end)
            elif token in shorter:
                token = shorter[token]
            else:
                dead.add(begin)
                token = path.pop()
                begin -= sizes[token]

    def _encode_plain(self, text: str) -> list[int]:
        return [i for word in self._split.findall(text) for i in self._encode_word(word.encode())]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, or of a unit of one."""
        found = list(self._cut.finditer(text)) if self._cut else []
        if not found:
            return self._encode_plain(text)
        out, at = [], 0
        for match in found:
            out += self._encode_plain(text[at : match.start()])
            out.append(self._added[match.group()])
            at = match.end()
        return out + self._encode_plain(text[at:])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that the ids spell, in UTF-8; broken characters become U+FFFD."""
        return self._labels.emit(ids).decode("utf-8", "replace").encode()

    def numbers(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        return self._numbers.emit(ids)[:-1]


@functools.lru_cache(maxsize=1)
def shared_automaton(definition: str) -> MergeAutomaton:
    """The automaton of a definition, kept between the tasks of one worker."""
    return MergeAutomaton(definition)


def automaton_encoder(definition: str) -> EncodeMany:
    """`encode_many` by the automaton."""
    encode = shared_automaton(definition).encode

    def encode_many(units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = list(map(encode, units))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", sizes.sum()), np.cumsum(sizes) - sizes, sizes

    return encode_many


def encode_documents(
    docs: DataFrame, definition: str, describe: Callable[[MergeAutomaton, np.ndarray], tuple], columns: str, keep_units: bool = True
) -> DataFrame:
    """Encode every text; per document doc_id, n_tokens and the `columns` (a DDL list) that `describe` makes of its ids.

    `docs` has doc_id (long) and text; other columns are ignored.  A null or empty text has no
    ids.  Rows that share a doc_id are encoded each for itself.  Workers remember the units of text they
    have encoded; without `keep_units` only within a batch, which leaves memory to the jobs that follow.
    """
    names = [field.name for field in StructType.fromDDL(columns)]

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        automaton, encoder = shared_automaton(definition), shared_encoder(automaton_encoder, definition)
        for texts in slices(batch.column("text")):
            found = encoder([texts.text(i).decode() for i in range(len(texts.rows))])
            made = [describe(automaton, ids) for ids in found]
            yield {
                "doc_id": batch.column("doc_id").slice(texts.rows.start, len(texts.rows)),
                "n_tokens": [len(ids) for ids in found],
                **{name: [row[k] for row in made] for k, name in enumerate(names)},
            }
        if not keep_units:
            encoder.forget()
            automaton.forget()

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(plain, encode, f"doc_id long, n_tokens long, {columns}")
