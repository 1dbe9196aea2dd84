"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Two words at one edit share the first or the last half of their letters, so every word goes to the blocks
of its halves.  A block is a sorted list, and each word is compared with those after it by dynamic programming:
the rows of the edit matrix (three cells, as more than one edit is never of interest) are kept for the letters
that the next word shares with this one, and where a shared beginning already needs two edits, all words with
that beginning are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import give_back_memory
from series_catalog.session import freeze

LETTERS = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
LOWER = {k: k + 32 for k in range(65, 91)}
PART_CHARACTERS = 1 << 20
MOST_COUNTED = 500_000
BUCKET_ROWS = 50_000


def lowered(word: str) -> str:
    """The word with A to Z lower-cased, and no other letter."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def parts_at_gaps(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """The text in parts of about `size` characters that cut no run of letters."""
    begin = 0
    while len(text) - begin > size:
        inside = RUN.match(text, begin + size)
        end = inside.end() if inside else begin + size
        yield text[begin:end]
        begin = end
    yield text[begin:]


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and `n`, its occurrences in all texts: runs of Latin letters, A to Z lower-cased.  A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(map(lowered, found), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                for part in parts_at_gaps(text.as_py() or ""):
                    found.update(RUN.findall(part))
                if len(found) > MOST_COUNTED:
                    yield counts()
                    found.clear()
        yield counts()
        del found
        give_back_memory()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _step(row: tuple[int, int, int], equal: int) -> tuple[int, int, int]:
    """The next row of the edit matrix around its diagonal, where `equal` has a bit for each of the three letters that match."""
    before, same, after = row
    low = min(same + 1, before + (not equal & 1))
    middle = min(same + (not equal & 2), after + 1, low + 1)
    high = min(after + (not equal & 4), middle + 1)
    return min(low, 2), min(middle, 2), min(high, 2)


_ROWS = [(a, b, c) for a in range(3) for b in range(3) for c in range(3)]
_NEXT = [[_ROWS.index(_step(row, equal)) for equal in range(8)] for row in _ROWS]
_START, _DIAGONAL, _DEAD = _ROWS.index((2, 0, 1)), _ROWS.index((1, 0, 1)), _ROWS.index((2, 2, 2))


def _shared(a: str, b: str) -> int:
    """Number of letters that both words begin with."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(k for k in range(n) if a[k] != b[k])


def near_pairs(words: list[str], least: int) -> Iterator[tuple[int, int]]:
    """Places (a < b) of the words in a sorted list that are one edit apart and share their first `least` letters."""
    shared = [0, *(_shared(a, b) for a, b in zip(words, words[1:], strict=False)), -1]
    for i, word in enumerate(words):
        size, k = len(word), i + 1
        rows = [_START] + [_DIAGONAL] * (size + 2)
        letters = f"\0{word}\0\0\0"  # stands for the letters around the diagonal
        valid = size
        while shared[k] >= least:
            other = words[k]
            depth = min(valid, shared[k])
            row = rows[depth]
            for letter in other[depth : size + 2]:
                equal = (letters[depth] == letter) | (letters[depth + 1] == letter) << 1 | (letters[depth + 2] == letter) << 2
                row = _NEXT[row][equal]
                depth += 1
                rows[depth] = row
                if row == _DEAD:
                    break
            valid = depth
            k += 1
            if row == _DEAD:
                while shared[k] >= depth:
                    k += 1
            elif abs(size - len(other)) < 2 and _ROWS[row][size - len(other) + 1] == 1:
                yield i, k - 1


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `near` and `near_n` for every two of `words` (word, n) that are one inserted, deleted or replaced letter apart."""
    blocks = max(1, words.count() // BUCKET_ROWS) * 4
    size = F.length("word")
    sides = [(F.lit(side), F.reverse("word") if side else F.col("word")) for side in (False, True)]
    kinds = F.array(*[F.struct((size - less).alias("shorter"), side.alias("back"), text.alias("text")) for less in (0, 1) for side, text in sides])
    placed = words.select("n", F.inline(kinds)).withColumn("half", F.expr("left(text, shorter div 2)"))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("shorter", "back", "half"), F.lit(blocks)))

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[name].to_pylist() for name in ("shorter", "back", "text", "n")), strict=True))
        out: list[tuple[str, int, str, int]] = []
        begin = 0
        while begin < len(rows):
            shorter, back = rows[begin][:2]
            end = begin
            while end < len(rows) and rows[end][:2] == (shorter, back):
                end += 1
            half = shorter // 2
            for a, b in near_pairs([row[2] for row in rows[begin:end]], half):
                (_, _, one, n), (_, _, two, m) = rows[begin + a], rows[begin + b]
                if min(len(one), len(two)) != shorter:
                    continue  # found in the block of the shorter word
                if back:
                    one, two = one[::-1], two[::-1]
                    if one[:half] == two[:half]:
                        continue  # found from the front
                out += [(one, n, two, m), (two, m, one, n)]
            begin = end
        give_back_memory()
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(("word", "n", "near", "near_n"), columns, (pa.string(), pa.int64()) * 2, strict=True)})

    return placed.groupBy("bucket").applyInArrow(compare, "word string, n long, near string, near_n long")


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """For all `words` (word, n; each once): `form`, `root`, `n`, `n_near` and `form_n`.

    A word's form is the most frequent word one edit away (of equals the first in code-point order), if that is at least
    `times` (2 or more) as frequent, else null.  Its root is where forms lead in the end: the word itself without one.
    Forms grow at least `times` as frequent with every step, so the way is short; each round doubles how far it is seen.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    found = found.select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = freeze(found)
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = freeze(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
