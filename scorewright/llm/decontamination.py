"""Benchmark passages in training texts, found with a suffix automaton of the test items.

The normalised items form generalised suffix automata of bounded size, which go to every
task. Documents are streamed through each; wherever the longest match reaches the window
length, the matched words are hit. A benchmark that fits one automaton takes one pass. For
a larger one, the hits of all passes are merged by the digest of the text. Texts are not
shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.automaton import WORD_BYTES, PhraseAutomaton, words_of
from scorewright.llm.store import Shared, saved, small_side, text_digest, without_texts

WINDOW = 13
ONE_IN = 20  # a document is contaminated if at least one in so many of its words is hit
PART_BYTES = 2_000_000  # of item text in one automaton; it takes about 100 times as much memory
BROADCAST_IDS = 1_000_000
BROADCAST_HITS = 100_000  # texts with their spans
SPANS = "array<struct<start:long,end:long>>"


class ItemMatcher:
    """Finds windows of test items in word sequences."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int = WINDOW):
        self.ids = [i for i, _ in items]
        phrases = [words_of(t) for _, t in items]
        self.window, self.automaton = window, PhraseAutomaton(phrases)
        short = [len(p) for p in phrases if 0 < len(p) < window]
        self.least, self.has_short = min([window, *short]), bool(short)
        self._items: dict[int, frozenset[int]] = {}

    def _with_window(self, state: int) -> frozenset[int]:
        """Items that hold the last ``window`` words of a run in ``state``."""
        if state not in self._items:
            s, a = state, self.automaton
            while a.length[a.link[s]] >= self.window:
                s = a.link[s]
            self._items[state] = frozenset(a.ends[s])
        return self._items[state]

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Hit spans (first word, word after the last), merged and in order, and the items found."""
        spans: list[list[int]] = []
        found: set[int] = set()
        for i, state, length in self.automaton.stream(words, self.least):
            reach = 0
            if length >= self.window:
                reach = self.window
                found |= self._with_window(state)
            if self.has_short:
                for item, n in self.automaton.whole_phrases(state, length):
                    if n < self.window:
                        reach = max(reach, n)
                        found.add(item)
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, found


def item_parts(items: Iterable[tuple[object, bytes]], window: int, most: int) -> Iterator[list[tuple[object, bytes]]]:
    """Items in lists of about ``most`` bytes; at least one list, which may be empty.

    A longer item is cut into pieces that overlap by a window less one word, so that each of
    its windows lies in a piece.
    """
    part, size = [], 0
    for item, text in items:
        pieces = [text]
        if len(text) > most:
            words = words_of(text)
            n = max(2 * window, most * len(words) // len(text))
            pieces = [b" ".join(words[i: i + n]) for i in range(0, max(1, len(words) - window + 1), n - window + 1)]
        for piece in pieces:
            if part and size + len(piece) > most:
                yield part
                part, size = [], 0
            part.append((item, piece))
            size += len(piece)
    yield part


def _scan(rows: DataFrame, items: list[tuple[object, bytes]], window: int, all_rows: bool) -> DataFrame:
    """``id``, ``n_words``, ``spans`` and the sorted ``names`` of the items found; rows without hits only if asked."""
    matcher = Shared(rows.sparkSession, ItemMatcher(items, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = matcher.value
        for b in batches:
            out = []
            for i, t in zip(b.column("id"), b.column("text")):
                words = words_of(t.as_py())
                spans, found = m.hits(words)
                if spans or all_rows:
                    names = sorted({m.ids[k] for k in found if m.ids[k] is not None})
                    out.append((i.as_py(), len(words), [{"start": s, "end": e} for s, e in spans], names))
            yield _batch(out, b.schema.field("id").type)

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, spans {SPANS}, names array<string>")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, n_words, spans, names = zip(*rows) if rows else ((),) * 4
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(n_words, pa.int64()), pa.array(spans, span),
                                       pa.array(names, pa.list_(pa.string()))], ["id", "n_words", "spans", "names"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        counts = [len(words_of(t.as_py())) for t in b.column("text")]
        yield pa.RecordBatch.from_arrays([b.column("id"), b.column("digest"), pa.array(counts, pa.int64())], ["id", "digest", "n_words"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans and names that several passes found in a text."""
    for b in batches:
        out = []
        for r in b.to_pylist():
            spans: list[dict[str, int]] = []
            for s in sorted((s for part in r["spans"] for s in part), key=lambda s: s["start"]):
                if spans and spans[-1]["end"] >= s["start"]:
                    spans[-1]["end"] = max(spans[-1]["end"], s["end"])
                else:
                    spans.append(s)
            out.append((r["id"], r["n_words"], spans, sorted({n for part in r["names"] for n in part})))
        yield _batch(out, b.schema.field("id").type)


def find_contamination(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``df``: key, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``,
    ``contaminated`` and ``spans`` (first hit word, word after the last).

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or of
    a whole item that is shorter. Items without words match nothing; an item without a key hits
    words but is not listed; items that share a key count once. Null and empty texts have no
    words. Keys may be null or repeated. The texts are read once for every PART_BYTES of items,
    and once more if there are several such parts.
    """
    chosen = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    parts = item_parts(((r.item, bytes(r.text)) for r in chosen.toLocalIterator()), window, PART_BYTES)
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    part, following = next(parts), next(parts, None)
    if following is None:
        hit = _scan(rows, part, window, True)
    else:
        texts, passes = rows.select(text_digest("text").alias("id"), "text"), []
        while part is not None:
            one = _scan(texts, part, window, False).groupBy("id").agg(*[F.first(c).alias(c) for c in ("n_words", "spans", "names")])
            passes.append(saved(one, "item-hits"))
            part, following = following, next(parts, None)
        every = reduce(DataFrame.unionByName, passes).groupBy("id").agg(
            F.first("n_words").alias("n_words"), F.collect_list("spans").alias("spans"), F.collect_list("names").alias("names"))
        merged = saved(every.mapInArrow(_merge, f"id string, n_words long, spans {SPANS}, names array<string>"), "merged-hits")
        merged = merged.select(F.col("id").alias("digest"), "spans", "names")
        counted = rows.withColumn("digest", text_digest("text")).mapInArrow(
            _count_words, f"id {rows.schema['id'].dataType.simpleString()}, digest string, n_words long")
        hit = counted.join(small_side(merged, BROADCAST_HITS), "digest", "left").select(
            "id", "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"), F.coalesce("names", F.array().cast("array<string>")).alias("names"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hit.withColumn("n_hit", n_hit).select(
        F.col("id").alias(key), "n_words", "n_hit", F.size("names").cast("long").alias("n_items"),
        F.sha2(F.array_join("names", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * ONE_IN >= F.col("n_words"))).alias("contaminated"), "spans")


def cut_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (first word, word after the last) and what stands between them."""
    data = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at: places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def _hit_texts(df: DataFrame, items: DataFrame, text: str) -> DataFrame:
    texts = df.select(text_digest(text).alias("digest"), F.col(text).alias("text"))
    hits = find_contamination(texts, items, "digest", "text").where("n_hit > 0")
    return saved(hits.select("digest", "contaminated", "spans").dropDuplicates(["digest"]), "hit-texts")


def remove_benchmark(df: DataFrame, items: DataFrame, text: str = "text", n_chars: str | None = None) -> DataFrame:
    """``df`` without its contaminated documents, and without the benchmark passages of the others.

    Texts without a hit stay byte for byte as they are. Of the other columns only ``n_chars``, if
    named, follows a cut. A cut may bring the words of another passage together, so what was cut
    is searched again. Rows are told apart by their text: null and repeated keys do no harm.
    """
    hits = _hit_texts(df, items, text)
    parts = [without_texts(df, text, hits.select("digest"), BROADCAST_IDS)]
    hits = hits.where("not contaminated")
    cut = F.udf(lambda t, spans: cut_words(t, [(s.start, s.end) for s in spans]), "string")
    while not hits.isEmpty():
        marked = df.join(small_side(hits.select("digest", F.col("spans").alias("_spans")), BROADCAST_HITS), text_digest(text) == F.col("digest"))
        df = marked.withColumn(text, cut(text, "_spans")).select(df.columns)
        df = saved(df.withColumn(n_chars, F.char_length(text).cast(df.schema[n_chars].dataType)) if n_chars else df, "cut-texts")
        hits = _hit_texts(df, items, text)
        parts.append(without_texts(df, text, hits.select("digest"), BROADCAST_IDS))
    return reduce(DataFrame.unionByName, parts)
