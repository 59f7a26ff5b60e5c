"""Score documents for toxicity, learnt from toxic examples and texts that nobody has judged.

A text is the set of its hashed runs of five bytes. The runs that stand out in toxic examples are the
inputs of a logistic model. No document is taken for harmless: the risk of calling a harmless text
toxic is that of all unjudged texts, less the share that the toxic ones among them cause, which the
class prior tells. This difference can't be negative; where the estimate falls below zero, the step
goes the other way, so the model doesn't fit single examples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN, BUCKET_BITS = 5, 22
INPUTS = 4_096  # runs that the model looks at
CHANCE = 3  # what a run of ordinary texts hardly reaches; about its distance from the mean in standard deviations
EXAMPLES, UNJUDGED = 3_000, 9_000  # largest samples that the model is fitted on
STEPS, RATE, RIDGE = 300, 0.05, 1e-4
TOXIC = 0.3
BLOCK = 1 << 20  # bytes handled at once, so that a very long text takes no more memory

# A-Z count as a-z, and every other ASCII character but digits and letters as a space
_PLAIN = np.array([ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)] + list(range(128, 256)), np.uint64)


def _runs(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all runs of the text, with a space before and after it."""
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
    for start in range(0, max(len(data) - RUN + 1, 0), BLOCK):
        plain = _PLAIN[data[start : start + BLOCK + RUN - 1]]
        joined = plain[: len(plain) - RUN + 1].copy()
        for i in range(1, RUN):
            joined <<= np.uint64(8)
            joined |= plain[i : len(plain) - RUN + 1 + i]
        joined *= np.uint64(0x9E3779B97F4A7C15)
        yield (joined >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _run_set(text: str | None) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.int32), *map(np.unique, _runs(text))]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class ToxicityModel:
    """A logistic model over the presence of runs, fitted on the run sets of toxic and of unjudged texts."""

    def __init__(self, toxic: list[np.ndarray], unjudged: list[np.ndarray], prior: float):
        counts = [np.bincount(np.concatenate([np.empty(0, np.int32), *sets]), minlength=1 << BUCKET_BITS) for sets in (toxic, unjudged)]
        often = np.flatnonzero(counts[0] >= 3)
        shares = [(c[often] + 1) / (len(sets) + 1) for c, sets in zip(counts, (toxic, unjudged))]
        telling = np.log(shares[0] / shares[1]) * np.sqrt(counts[0][often])
        order = np.argsort(-telling, kind="stable")[:INPUTS]
        picked = often[order[telling[order] > CHANCE]]
        self.place = np.zeros(1 << BUCKET_BITS, np.int16)  # 0: the model doesn't look at this run
        self.place[picked] = np.arange(1, len(picked) + 1)
        self.weights = np.zeros(len(picked) + 1)  # the first one is the same for all texts
        self._fit(*(self._inputs(sets) for sets in (toxic, unjudged)), prior)

    def _inputs(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        """The rows and inputs that are present, and the number of rows; input 0 is always present."""
        places = [np.unique(np.append(self.place[s], 0)) for s in sets]
        return np.repeat(np.arange(len(sets)), [len(p) for p in places]), np.concatenate(places), len(sets)

    def _fit(self, toxic: tuple, unjudged: tuple, prior: float) -> None:
        def logits(rows):
            return np.bincount(rows[0], self.weights[rows[1]], rows[2])

        def gradient(rows, slopes):
            return np.bincount(rows[1], slopes[rows[0]], len(self.weights)) / rows[2]

        # start from how much more frequent each run is in toxic texts; runs of one word say the same several times
        often, seldom = (np.bincount(rows[1], minlength=len(self.weights)) + 1 for rows in (toxic, unjudged))
        self.weights = 2 / RUN * np.log(often / (toxic[2] + 1) / (seldom / (unjudged[2] + 1)))
        self.weights[0] = np.log(prior / (1 - prior))
        slack = 2 * np.sqrt(prior / unjudged[2])  # by chance, so many more or fewer of the unjudged texts are toxic
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, STEPS + 1):
            on_toxic, on_unjudged = logits(toxic), logits(unjudged)
            missed = prior * gradient(toxic, _sigmoid(on_toxic) - 1)
            alarms = gradient(unjudged, _sigmoid(on_unjudged)) - prior * gradient(toxic, _sigmoid(on_toxic))
            alarm_risk = np.logaddexp(0, on_unjudged).mean() - prior * np.logaddexp(0, on_toxic).mean()
            slope = missed + alarms if alarm_risk >= -slack else -alarms
            slope[1:] += RIDGE * self.weights[1:]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            self.weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

        # shift all scores so that their mean over the unjudged texts is the prior
        low, high, rest = -50.0, 50.0, logits(unjudged)
        for _ in range(50):
            shift = (low + high) / 2
            low, high = (low, shift) if _sigmoid(rest + shift).mean() > prior else (shift, high)
        self.weights[0] += shift

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        present = np.zeros(len(self.weights), bool)
        for runs in _runs(text):
            present[self.place[runs]] = True
        present[0] = True
        return float(_sigmoid(self.weights[present].sum()))


def _picked(ids: DataFrame, size: int) -> DataFrame:
    """The ``size`` ids with the smallest hashes, or all if there are fewer."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    # no task sends many more rows than it has in the result
    bound = min(1.0, (size + 10 * size**0.5) / max(ids.count(), 1)) * 2.0**63
    return ids.filter(place <= F.lit(bound)).orderBy(place, "doc_id").limit(size)


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Fit on the ``docs`` that ``labels`` (doc_id, toxic) marks as toxic, and on others as unjudged texts.

    At most ``EXAMPLES`` and ``UNJUDGED`` documents are used, picked by a hash of their id. ``prior`` is the
    share of toxic documents in the corpus; without it, their share among those with a label.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0]
    if not prior or prior >= 1:
        raise ValueError("labels must mark some documents as toxic, but not all")
    toxic = _picked(known.filter("toxic = 1").select("doc_id"), EXAMPLES).withColumn("is_toxic", F.lit(True))
    others = _picked(docs.select("doc_id"), UNJUDGED).withColumn("is_toxic", F.lit(False))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_run_set(t.as_py()).tobytes() for t in batch["text"]], pa.binary()), batch["is_toxic"]], ["runs", "is_toxic"])

    picked = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(others)), "doc_id").select("text", "is_toxic")
    rows = picked.mapInArrow(collect, "runs binary, is_toxic boolean").toArrow()
    sets: dict[bool, list] = {True: [], False: []}
    for runs, is_toxic in zip(rows["runs"], rows["is_toxic"].to_pylist()):
        sets[is_toxic].append(np.frombuffer(runs.as_py(), np.int32))
    if not sets[True] or not sets[False]:
        raise ValueError("none of the documents is marked as toxic")
    return ToxicityModel(sets[True], sets[False], float(prior))


def _scorer(model) -> Callable:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t.as_py()) for t in texts], pa.float64())

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``TOXIC`` on) to every row.

    Only the text is scored, the whole of it. Null texts count as empty ones. Columns named ``score`` or
    ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.withColumn("score", _scorer(shared)(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
