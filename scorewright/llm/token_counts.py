"""Token counts of whole texts under a unigram piece model, with a shared trie.

The distinct pre-tokens of a batch are inserted in a trie. Forward scores of the
segmentation depend only on the characters so far, so each is computed once per trie
node and serves every pre-token with that prefix; the node that ends a pre-token holds
its token count. Sorted pre-tokens visit the trie depth first, so only the current
branch is kept in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.pieces import PieceModel, units
from scorewright.llm.store import Shared


def terminal_counts(words: Iterable[str], model: PieceModel) -> dict[str, int]:
    """Tokens of each distinct pre-token (as cut by ``units``)."""
    get, unknown, longest = model.scores.get, model.unknown, model.longest
    counts: dict[str, int] = {}
    branch, score, tokens = "", [0.0], [0]  # the trie's current branch; node d ends its first d characters
    for word in sorted(words):
        shared, most = 0, min(len(word), len(branch))
        while shared < most and word[shared] == branch[shared]:
            shared += 1
        del score[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            char = word[end - 1]
            known = char in model.scores
            best = score[end - 1] + (get(char) if known else unknown)
            n = tokens[end - 1] + (1 if known else len(char.encode()))
            for start in range(end - 2, max(0, end - longest) - 1, -1):
                s = get(word[start:end])
                if s is not None and score[start] + s >= best:  # of equal ones, the longest last piece
                    best, n = score[start] + s, tokens[start] + 1
            score.append(best)
            tokens.append(n)
        branch = word
        counts[word] = tokens[-1]
    return counts


def count_tokens(df: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: the key, ``n_pretokens`` and ``n_tokens`` of the whole text.

    Null and empty texts have 0 tokens; repeated rows are counted each on its own; other
    columns are ignored. There is no shuffle: batches are independent.
    """
    shared = Shared(df.sparkSession, model)  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for b in batches:
            cut = [units(t.as_py()) for t in b.column("text")]
            fresh = set().union(*cut).difference(known)
            if len(known) + len(fresh) > 400_000:  # bounds memory only; a forgotten unit is counted again
                known.clear()
                fresh = set().union(*cut)
            known.update(terminal_counts(fresh, shared.value))
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(map(len, cut), pa.int64()),
                 pa.array([int(sum(map(known.__getitem__, c))) for c in cut], pa.int64())], ["id", "pretokens", "tokens"])

    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, pretokens long, tokens long")
            .select(F.col("id").alias(key), F.col("pretokens").alias("n_pretokens"), F.col("tokens").alias("n_tokens")))
