"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The presence of a character n-gram in a text is a feature. Its value is the log ratio of how often
the n-gram occurs in toxic and in other training texts, so common and rare n-grams weigh little.
A logistic regression on these features gives the score. N-grams are hashed to a fixed number of
slots; scoring reads one weight for each slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.storage import stored
from aerowx.llm.words import blocks

#: Characters in an n-gram, and slots that n-grams are hashed to (a power of two).
GRAM, SLOTS = 6, 1 << 18
#: Labelled texts used for training at most; with more, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
#: Pseudo-count of texts, split like the classes: an n-gram seen in few texts has a ratio near zero.
SMOOTHING = 20.0


class Model(NamedTuple):
    weights: np.ndarray  # logistic weight times log-count ratio, per slot
    bias: float


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every character n-gram of each text, lower-cased and set between spaces; every text has one."""
    margin = " " * -(-GRAM // 2)
    padded = [f"{margin}{t.lower()}{margin}" for t in texts.fill_null("").to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    code = np.zeros(max(0, len(points) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        code = (code ^ points[k : k + len(code)]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    text = np.repeat(np.arange(len(padded)), sizes)
    inside = text[: len(code)] == text[GRAM - 1 :]
    return text[: len(code)][inside], code[inside] & np.uint32(SLOTS - 1)


def present(text: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without repeats of a slot in a text."""
    both = np.sort(text.astype(np.int64) * SLOTS + slot)
    both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
    return both // SLOTS, both % SLOTS


def training_features(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """``toxic`` and the distinct ``slots`` of the labelled texts, of at most ``TRAINING_ROWS``."""
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("toxic"))
    known = known.filter("id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    labelled = texts.join(F.broadcast(known), "id").select("toxic", "text")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 2 << 20):
                text, slot = present(*grams(block.column("text")))
                ends = np.searchsorted(text, np.arange(block.num_rows + 1))
                slot = slot.astype(np.int32)
                lists = pa.array([slot[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([block.column("toxic"), lists], ["toxic", "slots"])

    return stored(labelled.mapInArrow(slots, "toxic int, slots binary"), "toxicity-features")


def summed(features: DataFrame, size: int, part_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the vectors that ``part_of(toxic, sizes, slots)`` gives for batches of texts.

    ``slots`` are those of all texts end to end, ``sizes`` their numbers. Each task sums its own batches first,
    and one task adds up a vector from each of them.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("slots").to_pylist()
                sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
                total += part_of(batch.column("toxic").to_numpy(), sizes, np.frombuffer(b"".join(lists), np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for one in batch.column("total"):
                total += np.frombuffer(one.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    found = features.mapInArrow(part, "total binary").repartition(1).mapInArrow(whole, "total binary").first()
    return np.frombuffer(found.total)


def log_count_ratios(features: DataFrame) -> tuple[np.ndarray, int, int]:
    """Per slot, the log ratio of its share of toxic and of other texts; the number of either."""

    def counts(toxic: np.ndarray, sizes: np.ndarray, slots: np.ndarray) -> np.ndarray:
        seen = np.bincount(slots + SLOTS * np.repeat(toxic, sizes), minlength=2 * SLOTS)
        return np.append(seen, [len(toxic) - toxic.sum(), toxic.sum()])

    found = summed(features, 2 * SLOTS + 2, counts)
    n, p, (other, toxic) = found[:SLOTS], found[SLOTS:-2], found[-2:]
    if not toxic or not other:
        return np.zeros(SLOTS), int(toxic), int(other)
    share = toxic / (toxic + other)
    ratio = (p + SMOOTHING * share) / (toxic + SMOOTHING * share) * (other + SMOOTHING * (1 - share))
    return np.log(ratio / (n + SMOOTHING * (1 - share))), int(toxic), int(other)


def gradient(features: DataFrame, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Of the logistic loss over all rows, by weights and bias."""
    sent = features.sparkSession.sparkContext.broadcast(weights)

    def slope(toxic: np.ndarray, sizes: np.ndarray, slots: np.ndarray) -> np.ndarray:
        # every text has an n-gram, as it is set between spaces
        margin = bias + np.add.reduceat(sent.value[slots], np.cumsum(sizes) - sizes)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        return np.append(np.bincount(slots, np.repeat(error, sizes), SLOTS), error.sum())

    total = summed(features, SLOTS + 1, slope)
    sent.destroy()
    return total[:-1], float(total[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    steps: int = 25,
    penalty: float = 1e-2,
) -> Model:
    """Fits the classifier. Rows without text, id or a label of 0 or 1 are no examples.

    With no examples, or of one class only, every score is the same: the share of toxic examples,
    smoothed towards a half.
    """
    features = training_features(docs, labels, id_column, text_column, label_column).coalesce(24)  # bounds what a step returns
    ratios, toxic, other = log_count_ratios(features)
    start = float(np.log((toxic + 1) / (other + 1)))
    if not toxic or not other:
        return Model(np.zeros(SLOTS), start)
    # gradient steps with momentum, each slot's step scaled by its past gradients
    weights, bias, n = np.zeros(SLOTS), start, toxic + other
    speed, scale, bias_scale, bias_speed = np.zeros(SLOTS), np.full(SLOTS, 1e-12), 1e-12, 0.0
    for _ in range(steps):
        slope, bias_slope = gradient(features, weights * ratios, bias)
        slope = slope * ratios / n + penalty * weights
        scale, bias_scale = scale + slope**2, bias_scale + (bias_slope / n) ** 2
        speed = 0.5 * speed - 0.1 * slope / np.sqrt(scale)
        bias_speed = 0.5 * bias_speed - 0.3 * bias_slope / n / np.sqrt(bias_scale)
        weights, bias = weights + speed, bias + bias_speed
    return Model(weights * ratios, bias)


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The model's probability for each text, from all of its n-grams."""
    text, slot = present(*grams(texts))
    margin = model.bias + np.bincount(text, model.weights[slot], len(texts))
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def score_texts(docs: DataFrame, model: Model, keep: list[str], text_column: str = "text") -> DataFrame:
    """``row`` (a struct of the columns in ``keep``) and its ``score`` from 0 to 1. Null texts are scored as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_column}`").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 4 << 20):
                values = pa.array(scores(block.column("text"), sent.value))
                yield pa.RecordBatch.from_arrays([block.column("row"), values], ["row", "score"])

    return read.mapInArrow(score, f"row {read.schema['row'].dataType.simpleString()}, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all ids, by hash, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """Per document: its id, whether it is ``held_out`` from training, its ``score``, and ``predicted`` 1 or 0.

    Repeated documents are all scored. An empty table gives an empty result.
    """
    model = train(docs, labels.filter(~held_out(id_column)), id_column)
    found = score_texts(docs, model, [id_column]).select(F.col(f"row.`{id_column}`").alias(id_column), "score")
    return found.select(id_column, held_out(id_column).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""
    model = train(docs, labels.filter(~held_out(id_column)), id_column)
    return score_texts(docs, model, docs.columns).filter(F.col("score") < threshold).select("row.*")
