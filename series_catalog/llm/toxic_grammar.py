"""Toxicity of texts by a weighted finite-state grammar over clauses.

Every word of a clause becomes a symbol: insult, threat, target, negation, report or
other.  Small transducers each follow one aspect: whether a target was named, whether a
negation reaches this far, whether the clause reports what someone said.  A last one reads
what they emit, waits for a target that may still follow, and weighs each insult or threat.
Their composition is one table that goes through a clause once.

The insults are learned from labelled texts, as whole words and as word stems; the other
classes are short closed lists in English, German, French and Spanish.  A logistic curve
fitted to the same texts turns the weight of all matched clauses into a score.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.labelled import LabelledText, Logistic, fit_logistic, without_copies
from series_catalog.llm.text_arrays import map_batches, slices

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT, OTHER, END = b"ITGONRo."
# Closed classes of words in the four languages.
WORDS = {
    TARGET: "you your they he she her these those people du ihr sie tu vous ils elles vosotros ellos ellas usted",
    OBJECT: "them him dich euch ihn ihnen te toi os",
    NEGATION: "not no never neither nicht kein keine nie pas jamais aucun nunca ni tampoco",
    REPORT: "said says told called wrote quote sagte sagt schrieb dit disait dijo dice escribió",
    THREAT: "kill hurt destroy shoot töten umbringen tuer frapper matar golpear",
}
STEM_LENGTHS = range(3, 8)
LEAST_TEXTS, LEAST_SHARE, LEAST_WORDS = 3, 0.01, 5
LEAST_WORD_SHARE, LEAST_STEM_SHARE = 0.75, 0.88


def telling(seen: tuple[Counter, Counter], sizes: list[int], least: float) -> dict[str, float]:
    """Entries whose texts are toxic in a share of surely over `least`, were both classes equally common."""
    out = {}
    for entry, n in seen[1].items():
        toxic, clean = n / max(1, sizes[1]), (seen[0][entry] + 0.5) / max(1, sizes[0])
        share = toxic / (toxic + clean)
        margin = math.sqrt(share * (1 - share) / n)
        if n >= max(LEAST_TEXTS, LEAST_SHARE * sizes[1]) and share - 2 * margin > least:
            out[entry] = round(share - margin, 4)
    return out


def learn_insults(sample: list[LabelledText]) -> dict[str, float]:
    """Weights from 0 to 1 of words, and of stems (ending in `*`), that stand almost only in toxic texts.

    An entry needs three toxic texts and a hundredth of them all, near copies counted once; its
    weight is the share of toxic texts among those that hold it, less a margin for few texts.
    Stems are learned from the words that are not known by then, and need five of them.
    """
    texts = [({token for token in TOKEN.findall(text.lower()) if len(token) > 2}, label) for text, label, _ in without_copies(sample)]
    sizes = [sum(label == value for _, label in texts) for value in (0, 1)]
    words, stems, members = (Counter(), Counter()), (Counter(), Counter()), Counter()
    for found, label in texts:
        words[label].update(found)
    known = telling(words, sizes, LEAST_WORD_SHARE)
    for found, label in texts:
        stems[label].update({f"{word[:n]}*" for word in found - known.keys() for n in STEM_LENGTHS if len(word) > n})
    for word in words[1].keys() - known.keys():
        members.update(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)
    return known | {stem: weight for stem, weight in telling(stems, sizes, LEAST_STEM_SHARE).items() if members[stem] >= LEAST_WORDS}


class Harm(NamedTuple):
    """Weights of an insult or threat: aimed at someone, at nobody, and what a negation or a report leaves of either."""

    aimed: float
    alone: float
    denied: float
    reported: float


HARMS = {INSULT: Harm(1.0, 0.7, 0.4, 0.7), THREAT: Harm(2.0, 0.0, 0.1, 0.4)}
WORDS_AFTER = 3


def near(symbols: tuple[int, ...], reach: int) -> Callable[[int, int], tuple[int, bool]]:
    """A transducer that emits whether one of `symbols` came at most `reach` words before."""
    return lambda state, read: (reach if read in symbols else max(0, state - 1), state > 0)


CONTEXT = [near((TARGET, OBJECT), 6), near((OBJECT,), 3), near((NEGATION,), 2), near((REPORT,), 8)]


def weigh(waiting: tuple[float, int] | None, read: int, named: bool, object_named: bool, denied: bool, reported: bool) -> tuple:
    """The transducer behind `CONTEXT`: it emits the weight that each word adds to the last insult or threat.

    An insult is aimed at anyone named before it.  Before a threat only an object counts, since
    "they hurt" has a subject there.  A target up to three words later adds what was held back.
    """
    if read in HARMS:
        harm = HARMS[read]
        left = (harm.denied if denied else 1.0) * (harm.reported if reported else 1.0)
        if named if read == INSULT else object_named:
            return None, harm.aimed * left
        return ((harm.aimed - harm.alone) * left, WORDS_AFTER), harm.alone * left
    if waiting and read in (TARGET, OBJECT):
        return None, waiting[0]
    return ((waiting[0], waiting[1] - 1) if waiting and waiting[1] > 1 else None), 0.0


@functools.cache
def grammar() -> list[dict[int, tuple[int, float]]]:
    """The composition of `CONTEXT` and `weigh`: for each state, from 0 on, the next state and the weight by symbol."""
    numbers = {((0,) * len(CONTEXT), None): 0}
    waiting, table = list(numbers), []
    for states, held in waiting:
        row = {}
        for symbol in (INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT, OTHER):
            after, flags = zip(*(step(state, symbol) for state, step in zip(states, CONTEXT, strict=True)), strict=True)
            next_held, weight = weigh(held, symbol, *flags)
            if (after, next_held) not in numbers:
                numbers[after, next_held] = len(numbers)
                waiting.append((after, next_held))
            row[symbol] = numbers[after, next_held], weight
        table.append(row)
    return table


class Lexicon(dict):
    """Symbol of each word, found once; at most half a million words are remembered."""

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self._insults = insults
        self._closed = {word: symbol for symbol, words in WORDS.items() for word in words.split()} | dict.fromkeys(".!?;:\n", END)

    def weight(self, word: str) -> float:
        """The word's own weight, or that of its longest known stem."""
        entries = itertools.chain([word], (f"{word[:n]}*" for n in reversed(STEM_LENGTHS) if len(word) > n))
        return next((self._insults[entry] for entry in entries if entry in self._insults), 0.0)

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        symbol = self[word] = self._closed.get(word) or (INSULT if self.weight(word) else OTHER)
        return symbol


@functools.lru_cache(maxsize=2)
def shared_lexicon(insults: tuple[tuple[str, float], ...]) -> Lexicon:
    """The lexicon of a list of insults, kept between the tasks of one worker."""
    return Lexicon(dict(insults))


def clause_weight(text: str, lexicon: Lexicon) -> float:
    """Weight of all insults and threats in a text's clauses; 0 for the empty text."""
    tokens = TOKEN.findall(text.lower())
    symbols = bytes(map(lexicon.__getitem__, tokens))
    total, at = 0.0, 0
    if INSULT not in symbols and THREAT not in symbols:
        return total
    table = grammar()
    for clause in symbols.split(b"."):
        if INSULT in clause or THREAT in clause:
            state, own = 0, 0.0
            for k, symbol in enumerate(clause):
                if symbol in HARMS:
                    own = lexicon.weight(tokens[at + k]) if symbol == INSULT else 1.0
                state, weight = table[state][symbol]
                total += weight * own
        at += len(clause) + 1
    return total


class ToxicityModel(NamedTuple):
    """Weights of insults, and the curve from a text's clause weight to its score."""

    insults: dict[str, float]
    curve: Logistic

    def scores(self, weights: list[float]) -> np.ndarray:
        return self.curve(np.log1p(np.array(weights, float)).reshape(-1, 1))


def fit_toxicity(sample: list[LabelledText]) -> ToxicityModel:
    """Insults and curve from labelled texts.

    Two made-up rows, a clean one without any match and a toxic one of weight 2, keep the curve rising where labels are few.
    """
    insults = learn_insults(sample)
    lexicon = Lexicon(insults)
    rows = [(clause_weight(row.text, lexicon), row.label, row.weight) for row in sample] + [(0.0, 0, 1.0), (2.0, 1, 1.0)]
    totals, labels, weights = (np.array(x, float) for x in zip(*rows, strict=True))
    return ToxicityModel(insults, fit_logistic(np.log1p(totals).reshape(-1, 1), labels, weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Doc_id and toxicity_score of every row; null texts score as empty ones, other columns are ignored."""
    entries = tuple(sorted(model.insults.items()))

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        lexicon = shared_lexicon(entries)
        weights = [clause_weight(texts.text(i).decode(), lexicon) for texts in slices(batch.column("text")) for i in range(len(texts.rows))]
        yield {"doc_id": batch.column("doc_id"), "toxicity_score": model.scores(weights)}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, toxicity_score double")
