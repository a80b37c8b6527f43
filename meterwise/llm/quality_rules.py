"""Statistics of texts, and a decision list learned from labelled ones that rejects poor texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrays import RunHashes, mixed, slices, spread, text_bytes, word_numbers, word_spans

PIECE_BYTES = 2 << 20
#: Words in a window whose repetitions count.
REPEAT = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[0x41:0x5B] = True

#: What rules may test, per word, line or character so that a text's length doesn't matter.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
}


def text_statistics(documents: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Counts of each text, next to the struct ``document`` of the columns to carry (all if not
    given).

    Words are separated by ASCII white space. ``word_chars``: characters in words; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an
    earlier one; ``n_repeat_words``: words in runs of five that the text has twice or more;
    ``n_capitals``: A-Z. A null text has none of these.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in carry or documents.columns]).alias("document"),
        F.col(text).cast("string").alias("text"),
    )
    schema = rows.select("document", *[F.lit(0).cast("long").alias(name) for name in COUNTS]).schema
    return rows.mapInArrow(_measured, schema)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("text"), PIECE_BYTES):
            rows = batch.slice(first, last - first)
            counts = [pa.array(x.astype(np.int64)) for x in measure(rows.column("text"))]
            yield pa.RecordBatch.from_arrays([rows.column("document"), *counts], ["document", *COUNTS])


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The counts of :func:`text_statistics`, in the order of ``COUNTS``."""
    data, offsets = text_bytes(texts)
    starts, ends, document = word_spans(data, offsets)
    size = len(texts)
    n_words = np.bincount(document, minlength=size)

    def within(marked: np.ndarray) -> np.ndarray:
        totals = np.append(0, np.cumsum(marked))
        return totals[offsets[1:]] - totals[offsets[:-1]]

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    begins_char = (data & 0xC0) != 0x80
    word_chars = within(begins_char & (np.cumsum(in_word[:-1], dtype=np.int8) > 0))

    edge = np.zeros(len(data) + 2, bool)
    edge[1:-1] = data == 0x0A
    edge[offsets] = True
    at = np.flatnonzero(edge[:-1])
    line_starts, line_ends = at[:-1], at[1:]
    words_before = np.searchsorted(starts, at)
    filled = words_before[1:] > words_before[:-1]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_ends = line_ends - (data[line_ends - 1] == 0x0A)
    line_of = np.searchsorted(offsets, line_starts, "right") - 1
    line, contents = word_numbers(data, line_starts, line_ends)
    _, kept = np.unique(line_of * (len(contents) + 1) + line, return_index=True)
    n_lines = np.bincount(line_of, minlength=size)

    runs = spread(np.cumsum(n_words) - n_words, np.maximum(n_words - REPEAT + 1, 0))
    words = word_numbers(data, starts, ends)[0]
    codes = RunHashes(mixed(words.astype(np.uint64) + np.uint64(1))).of(runs, runs + REPEAT) ^ mixed(document[runs].astype(np.uint64))
    order = np.argsort(codes, kind="stable")
    same = np.flatnonzero(codes[order][1:] == codes[order][:-1])
    first, second = runs[order[same]], runs[order[same + 1]]
    equal = document[first] == document[second]
    for k in range(REPEAT):
        equal &= words[first + k] == words[second + k]
    same = same[equal]
    change = np.zeros(len(starts) + 1, np.int64)
    twice = np.unique(runs[order[np.concatenate([same, same + 1])]]) if len(same) else runs[:0]
    np.add.at(change, twice, 1)
    np.add.at(change, twice + REPEAT, -1)
    repeated = np.bincount(document[np.cumsum(change[:-1]) > 0], minlength=size)
    return [
        n_words, word_chars, within(_SYMBOLS[data]), n_lines - np.bincount(line_of[kept], minlength=size),
        repeated, n_lines, within(_CAPITALS[data]),
    ]


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Rejects texts for which every condition (feature, whether it must be above, bound) holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def matches(self, values: dict[str, np.ndarray]) -> np.ndarray:
        tests = [values[name] > bound if above else values[name] <= bound for name, above, bound in self.conditions]
        return np.logical_and.reduce(tests)

    def expression(self) -> Column:
        tests = []
        for name, above, bound in self.conditions:
            part, whole = FEATURES[name]
            value = F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
            tests.append(value > bound if above else value <= bound)
        return reduce(Column.__and__, tests)


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: false for the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    first, *rest = rules
    chain = F.when(first.expression(), F.lit(False))
    for rule in rest:
        chain = chain.when(rule.expression(), F.lit(False))
    return chain.otherwise(F.lit(True))


def learn_rules(
    documents: DataFrame, labels: DataFrame, most_labelled: int = 50_000, precision: float = 0.95,
    doc_id: str = "doc_id", text: str = "text", quality: str = "quality",
) -> list[Rule]:
    """A decision list from the labels ``quality`` 0 (reject) and 1 (keep).

    At most ``most_labelled`` labelled texts are used, those with the smallest hashes of their ids.
    The list of them is that short, so it is sent to all executors and texts stay where they are.
    Rows without an id or label are left out; without any labels there are no rules.
    """
    chosen = (
        labels.select(F.col(doc_id).cast("long").alias("labelled"), F.col(quality).cast("int").alias("quality"))
        .where("labelled is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("labelled"), "labelled", "quality")
        .limit(most_labelled)
    )
    texts = documents.select(F.col(doc_id).cast("long").alias("named"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("named") == F.col("labelled"))
    found = text_statistics(rows, carry=["labelled", "quality"]).select("document.*", *COUNTS).toPandas()
    found = found.sort_values(["labelled", "quality", *COUNTS])
    values = {
        name: found[part].to_numpy() / np.maximum(found[whole].to_numpy(), 1)
        for name, (part, whole) in FEATURES.items()
    }
    return cover(values, found["quality"].to_numpy() == 0, precision)


def cover(values: dict[str, np.ndarray], poor: np.ndarray, precision: float, most_rules: int = 20) -> list[Rule]:
    """Learn one rule after the other, each from the texts that earlier rules leave.

    Two thirds of them grow a rule, condition by condition; the others prune it from the end. A rule
    counts if it is right at least as often as ``precision`` on the texts that didn't grow it.
    """
    rules, left = [], np.arange(len(poor))
    third = np.random.default_rng(7).integers(0, 3, len(poor)) == 0
    while len(rules) < most_rules:
        grow, prune = left[~third[left]], left[third[left]]
        rule = _pruned(_grown(values, poor, grow), values, poor, prune)
        if rule is None:
            break
        hit = rule.matches({name: column[prune] for name, column in values.items()})
        if hit.sum() < 5 or poor[prune][hit].mean() < precision:
            break
        rules.append(rule)
        left = left[~rule.matches({name: column[left] for name, column in values.items()})]
    return rules


def _grown(values, poor, rows) -> Rule:
    """Add the condition with the largest information gain until no good text is left."""
    conditions: list[tuple[str, bool, float]] = []
    while len(conditions) < 4 and len(rows) and poor[rows].any() and not poor[rows].all():
        before, best = np.log2(poor[rows].mean()), (0.0, None)
        for name, column in values.items():
            order = np.argsort(column[rows], kind="stable")
            sorted_values, hits = column[rows][order], np.cumsum(poor[rows][order])
            cut = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
            for above in (False, True):
                right = hits[-1] - hits[cut] if above else hits[cut]
                total = len(rows) - cut - 1 if above else cut + 1
                gain = right * (np.log2(np.maximum(right, 1e-9) / total) - before)
                if len(gain) and gain.max() > best[0]:
                    at = cut[int(gain.argmax())]
                    best = (gain.max(), (name, above, float((sorted_values[at] + sorted_values[at + 1]) / 2)))
        if best[1] is None:
            break
        conditions.append(best[1])
        rows = rows[Rule((best[1],)).matches({name: column[rows] for name, column in values.items()})]
    return Rule(tuple(conditions))


def _pruned(rule: Rule, values, poor, rows) -> Rule | None:
    """The shortest start of a rule that does best on other texts."""
    there, best = {name: column[rows] for name, column in values.items()}, (0.0, None)
    for length in range(1, len(rule.conditions) + 1):
        shorter = Rule(rule.conditions[:length])
        hit = shorter.matches(there)
        right, wrong = int(poor[rows][hit].sum()), int((~poor[rows][hit]).sum())
        worth = (right - wrong) / max(right + wrong, 1)
        if worth > best[0]:
            best = (worth, shorter)
    return best[1]
