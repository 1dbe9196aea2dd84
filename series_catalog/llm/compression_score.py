"""Text quality by compression: good text shrinks further with a dictionary of good text than with one of bad text.

Two zstandard dictionaries hold pieces of labelled good and bad texts.  A text is cut
into blocks, each compressed on its own with either dictionary, so that the dictionary
counts for more than what the text itself repeats.  The difference of the two sizes per
byte, beside the size itself (which tells endless repetition), becomes a score by a
logistic curve fitted on labelled texts that are not in the dictionaries.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.labelled import LabelledText, Logistic, fit_logistic
from series_catalog.llm.text_arrays import map_batches, slices

DICTIONARY_BYTES = 1 << 17
PIECE_BYTES = 64
BLOCK_BYTES = 1024
LEVEL = 3


class QualityModel(NamedTuple):
    """Dictionaries of bad and good text, and the curve over their compressed sizes."""

    bad: bytes
    good: bytes
    curve: Logistic


def dictionary_of(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """An equal share of `size` from every text, in pieces from all over it; what short texts leave goes to the longer ones."""
    pieces: list[bytes] = []
    left = size
    for i, text in enumerate(sorted(texts, key=len)):
        share = left // (len(texts) - i)
        count = 1 if len(text) < share else max(1, share // (PIECE_BYTES + 1))
        length = min(len(text), share // count - 1)
        if length <= 0:
            continue
        # Each piece has its own stretch of the text; where in the stretch it lies differs from text to text.
        stretch, place = len(text) / count, i * 0.618 % 1
        begins = [int(k * stretch + place * (stretch - length)) for k in range(count)]
        pieces += [text[begin : begin + length] for begin in begins]
        left -= count * (length + 1)
    return b"\n".join(pieces)


@functools.lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor with a dictionary, ready for use and kept between the tasks of one worker."""
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    if content:
        content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_features(text: bytes, bad: bytes, good: bytes) -> tuple[float, float]:
    """By how much less a text takes with the good dictionary than with the bad one, and what it takes, per byte."""
    sizes = []
    for dictionary in (bad, good):
        compress = compressor(dictionary).compress
        sizes.append(sum(len(compress(text[at : at + BLOCK_BYTES])) for at in range(0, len(text), BLOCK_BYTES)))
    return (sizes[0] - sizes[1]) / max(1, len(text)), sizes[1] / max(1, len(text))


def fit_quality(sample: list[LabelledText]) -> QualityModel:
    """Dictionaries from every other text of either class, the curve from the rest."""
    classes = [[(row.text.encode(), row.label, row.weight) for row in sample if row.label == value] for value in (0, 1)]
    bad, good = (dictionary_of([text for text, _, _ in texts[::2]]) for texts in classes)
    rest = [row for texts in classes for row in texts[1::2]]
    features = np.array([size_features(text, bad, good) for text, _, _ in rest]).reshape(-1, 2)
    return QualityModel(bad, good, fit_logistic(features, np.array([x[1] for x in rest]), np.array([x[2] for x in rest])))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of `docs` with its columns and a `quality_score` from 0 (bad) to 1 (good) for its whole text.

    A column of that name is replaced.  Null and empty texts compress to nothing and so score
    like endless repetition.
    """
    kept = docs.drop("quality_score")

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        features = [
            size_features(texts.text(i), model.bad, model.good) for texts in slices(batch.column("text")) for i in range(len(texts.rows))
        ]
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        yield columns | {"quality_score": model.curve(np.array(features).reshape(-1, 2))}

    return map_batches(kept, score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", quality_score double").select(
        *(F.col(f"`{name}`") for name in kept.columns), "quality_score"
    )
