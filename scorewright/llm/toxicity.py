"""Toxicity scores from subword embeddings.

A passage of a few words is the average of the embeddings of its words' character
n-grams, followed by a linear softmax; both are trained together in numpy. Words that
were never seen, misspellings among them, share n-grams with known ones. A text scores as
high as its worst passage, so a long text does not hide an insult.

Training sees whole texts first and then, epoch by epoch, the passage of each text that
the model finds worst. It runs in one task on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.automaton import WORD_BYTES
from scorewright.llm.store import Shared, saved, text_digest, without_texts

BUCKET_BITS = 18
SIZES = (3, 4, 5)  # bytes of an n-gram; a word's first and last n-grams hold the space beside it
PASSAGE = 5  # words
SAMPLE_ROWS = 1500  # of each label, at most
SAMPLE_BYTES = 20_000  # longer labelled texts are not used for training
BROADCAST_IDS = 1_000_000
CHUNK_BYTES = 1_000_000  # texts scored together
_CODES = np.random.default_rng(7).integers(1, 2**32, 256, dtype="u4")


class Grams:
    """Hashed n-grams of several texts at once, by the byte they start at.

    ``words`` are the bytes before each word, ``first_word[d]`` is the number of text d's first
    word. N-grams that span a space go to a last bucket of their own, whose weight is 0.
    """

    def __init__(self, texts: list[bytes]):
        joined = b" " + b" ".join(t.translate(WORD_BYTES) for t in texts) + b" "
        data = np.frombuffer(joined, "u1")
        gap = data == 32
        self.words = np.flatnonzero(gap[:-1] & ~gap[1:])
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first_word = np.searchsorted(self.words, begins)
        code = rolled = _CODES[data]
        clear = ~gap[1:]  # clear[i]: no space from byte i + 1 to the n-gram's last but one
        self.buckets, held = [], np.zeros(len(data), "u1")
        for n in range(2, min(max(SIZES), len(data)) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) + code[n - 1:]
            if n > 2:
                clear = clear[: len(rolled)] & ~gap[n - 2: n - 2 + len(rolled)]
            if n in SIZES:
                mixed = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
                mixed[~clear] = 2**BUCKET_BITS
                self.buckets.append(mixed.view("i4"))
                held[: len(clear)] += clear
        self.held = self._by_word(held)
        number = np.arange(len(self.words))
        self.first = np.maximum(number + 1 - PASSAGE, np.repeat(self.first_word[:-1], np.diff(self.first_word)))

    def _by_word(self, x: np.ndarray) -> np.ndarray:
        """Running sums of per-byte values, up to each word."""
        sums = np.add.reduceat(x, self.words, dtype="f8") if len(self.words) else np.empty(0)
        return np.concatenate([[0.0], np.cumsum(sums)])

    def passages(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of the n-grams of each passage; passage i ends with word i and stays in its text."""
        total = np.zeros(max(map(len, self.buckets), default=0), "f4")
        for b in self.buckets:
            total[: len(b)] += weights[b]
        total = self._by_word(total)
        return (total[1:] - total[self.first]) / np.maximum(self.held[1:] - self.held[self.first], 1)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the highest passage mean and that passage's last word; -inf and -1 without words."""
        means, score, at = self.passages(weights), np.full(len(self.first_word) - 1, -np.inf), np.full(len(self.first_word) - 1, -1)
        for d in np.flatnonzero(np.diff(self.first_word)):
            a, b = self.first_word[d], self.first_word[d + 1]
            at[d] = a + np.argmax(means[a:b])
            score[d] = means[at[d]]
        return score, at

    def inside(self, first: int, last: int) -> np.ndarray:
        """Buckets of the words from ``first`` to ``last``."""
        a = self.words[first]
        b = self.words[last + 1] if last + 1 < len(self.words) else None
        found = np.concatenate([x[a:b] for x in self.buckets])
        return found[found < 2**BUCKET_BITS]


def train(texts: list[bytes], toxic: np.ndarray, dims: int = 8, coarse: int = 2, updates: int = 1200, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return the logit weight of each n-gram bucket and the offset.

    ``coarse`` epochs over whole texts are followed by about ``updates`` steps on worst passages.
    """
    rng = np.random.default_rng(11)
    table = rng.normal(0, 0.1, (2**BUCKET_BITS, dims)).astype("f4")
    top = rng.normal(0, 1, dims).astype("f4")
    offset = 0.0
    speed, speed_top = np.full(len(table), 1e-6, "f4"), 1e-6  # Adagrad
    grams = Grams(texts)
    weight = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1)) * len(toxic)
    n_parts = max(1, len(texts) // 64)
    for epoch in range(coarse + -(-updates // n_parts)):
        if epoch < coarse:
            spans = zip(grams.first_word[:-1], grams.first_word[1:] - 1)
        else:
            spans = ((grams.first[i], i) if i >= 0 else (0, -1) for i in grams.worst(np.append(table @ top, np.float32(0)))[1])
        bags = [grams.inside(i, j) if i <= j else np.empty(0, "i4") for i, j in spans]
        order = rng.permutation(len(texts))
        for part in np.array_split(order, n_parts):
            ids = np.concatenate([bags[i] for i in part])
            sizes = np.array([len(bags[i]) for i in part])
            row = np.repeat(np.arange(len(part)), sizes)
            mean = np.stack([np.bincount(row, table[ids, k], len(part)) for k in range(dims)], 1) / np.maximum(sizes, 1)[:, None]
            wrong = weight[part] * (1 / (1 + np.exp(-np.clip(mean @ top + offset, -30, 30))) - toxic[part])
            used, at = np.unique(ids, return_inverse=True)
            pull = np.bincount(at, (wrong / np.maximum(sizes, 1))[row], len(used))
            speed[used] += pull**2
            step = (pull / np.sqrt(speed[used]))[:, None] * top
            push = wrong @ mean / len(part)
            speed_top += push @ push
            table[used] -= 0.1 * rate * step
            top -= (rate * push / np.sqrt(speed_top)).astype("f4")
            offset -= 0.1 * rate * wrong.mean()
    return np.append(table @ top, 0).astype("f4"), float(offset)


def fit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> tuple[np.ndarray, float] | None:
    """Train on at most ``sample_rows`` rows of each label (in the order of a hash of the key), of texts
    of at most ``sample_bytes`` bytes; together they bound the memory of the one task that trains.

    ``labels`` holds the key and a 0/1 label; other labels and rows without text are not used.
    Returns None unless both labels occur: there is nothing to learn then.
    """
    texts = df.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")).where(F.octet_length("text").between(1, sample_bytes))
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    present = saved(texts.select("id").join(known, "id"), "labelled")
    chosen = None
    for y in (0, 1):
        part = present.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = texts.join(F.broadcast(saved(chosen, "sampled-labels")), "id")  # at most 2 x sample_rows

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        if rows.toxic.nunique() < 2:
            return pd.DataFrame({"weights": [], "offset": []})
        weights, offset = train([bytes(t) for t in rows.text], rows.toxic.to_numpy())
        return pd.DataFrame({"weights": [weights.tobytes()], "offset": [offset]})

    found = sample.withColumn("task", F.lit(0)).groupBy("task").applyInPandas(run, "weights binary, offset double").first()
    return (np.frombuffer(found.weights, "f4"), found.offset) if found else None


def score(df: DataFrame, model: tuple[np.ndarray, float] | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: the key and ``score`` from 0 to 1 for the whole text.

    Texts without words, null ones among them, score 0, as does every text without a model.
    """
    shared = Shared(df.sparkSession, model)  # one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t or b"" for t in b.column("text").to_pylist()]
            scores, start = np.zeros(len(texts)), 0
            while shared.value and start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK_BYTES):
                    size += len(texts[end])
                    end += 1
                weights, offset = shared.value
                worst = Grams(texts[start:end]).worst(weights)[0]
                scores[start:end] = np.where(worst == -np.inf, 0, 1 / (1 + np.exp(-np.clip(worst + offset, -30, 30))))
                start = end
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(scores)], ["id", "score"])

    rows = df.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", key)


def drop_toxic(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", limit: float = 0.5) -> DataFrame:
    """``df`` without the rows that score ``limit`` or more; all columns stay.

    Rows are dropped by their text, so null and repeated keys do no harm.
    """
    texts = df.select(text_digest(text).alias("digest"), F.col(text).alias("text"))
    bad = score(texts, fit(df, labels, key, text), "digest", "text").where(F.col("score") >= limit).select("digest").distinct()
    return without_texts(df, text, saved(bad, "toxic"), BROADCAST_IDS)
