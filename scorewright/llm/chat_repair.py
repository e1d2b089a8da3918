"""Repair of damaged conversations by weighted interval parsing.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Every turn may be kept, given another role or deleted, and empty turns may be
inserted anywhere, each at a cost. The cheapest repair is the parse of the whole conversation by
a grammar in Chomsky normal form. Its symbols are pairs of role states, (p, q): turns that lead a
conversation in state p to state q. They split as (p, q) -> (p, m) (m, q). A span's cell holds the
cheapest edits for each symbol, closed under insertions before and after, and cells are combined
bottom-up by span length.

Because every split of a span offers the same choices to this grammar, one split for each span
gives the minimum. So the work grows with the length of a conversation, not with its cube, and
spans that look alike share one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.store import ROW, saved, with_row_keys

#: Cost of each edit, by the letter that stands for it in an audit.
KEEP, REROLE, DELETE, INSERT = (0, "K"), (2, "R"), (3, "D"), (2, "I")
TRUNCATED = 1  # added for a truncated turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)
#: Role states: which initial leads from which state to which.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}  # of changed and inserted turns

WHITE_SPACE = " \t\n\x0b\x0c\r"
CELLS = 100_000  # cells a task remembers
SHORT = 32  # turns of the longest span that is remembered
Cell = dict[tuple[int, int], tuple[int, str]]

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDITS = "edits array<struct<position: long, row: long, role: string, edit: string>>"


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    """The cheapest edits of each symbol; of equally cheap ones, those whose letters come first."""
    best: Cell = {}
    for symbol, edits in options:
        if symbol not in best or edits < best[symbol]:
            best[symbol] = edits
    return best


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two adjoining spans."""
    return _least(((p, q), (a[0] + b[0], a[1] + b[1])) for (p, m), a in left.items() for (n, q), b in right.items() if m == n)


def _insertions() -> Cell:
    """The cell of a span without turns: the fewest inserted turns between two states."""
    none = {(p, p): (0, "") for p in range(4)}
    one = _least(((p, q), INSERT) for (p, initial), q in NEXT.items() if initial in ROLES)
    cell = none
    for _ in range(3):
        cell = _least([*cell.items(), *combine(cell, one).items()])
    return cell


INSERTIONS = _insertions()


def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn. ``fault``: b blank, d duplicate, t truncated, or a space."""
    options = [((p, p), DELETE) for p in range(4)]
    if fault not in "bd":
        more = TRUNCATED * (fault == "t")
        for (p, to), q in NEXT.items():
            if to == initial:
                options.append(((p, q), (KEEP[0] + more, KEEP[1])))
            if to in ROLES:
                options.append(((p, q), (REROLE[0] + more, REROLE[1])))
    return combine(combine(INSERTIONS, _least(options)), INSERTIONS)


def span_cell(turns: str, known: dict[str, Cell]) -> Cell:
    """The cell of a span, written as initial and fault of each turn; ``known`` remembers short spans."""
    cell = known.get(turns)
    if cell is None:
        n = len(turns) // 2
        if n == 1:
            cell = turn_cell(*turns)
        else:
            half = 1 << (n - 1).bit_length() - 1  # aligned, so that like spans meet in ``known``
            cell = combine(span_cell(turns[:2 * half], known), span_cell(turns[2 * half:], known))
        if n <= SHORT and len(known) < CELLS:
            known[turns] = cell
    return cell


def cheapest_repair(turns: str, known: dict[str, Cell]) -> tuple[int, str]:
    """Cost and audit (the letters of the edits in order) of the cheapest repair of a conversation."""
    cell = span_cell(turns, known) if turns else INSERTIONS
    return min(cell[START, end] for end in COMPLETE if (START, end) in cell)


def repaired_roles(initials: str, audit: str) -> list[tuple[int | None, str | None, str]]:
    """Index of the turn (None: inserted), new role (None: as it was) and letter of each turn that stays."""
    state, at, out = START, 0, []
    for letter in audit:
        kept = letter == KEEP[1]
        if letter != DELETE[1]:
            initial = initials[at] if kept else "a" if state == USER else "u"
            state = NEXT[state, initial]
            out.append((None if letter == INSERT[1] else at, None if kept else ROLES[initial], letter))
        at += letter != INSERT[1]
    return out


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, Cell] = {}
    for b in batches:
        out = []
        for key, turns in zip(b.column("id").to_pylist(), b.column("turns").to_pylist()):
            seen, faults = set(), ""
            for t in turns:
                said = t["role"], t["digest"]
                faults += "b" if not t["last"] else "d" if said in seen else " " if t["last"] in ".!?" else "t"
                seen.add(said)
            initials = "".join(t["role"][:1] or " " for t in turns)
            numbers = {t["turn"] for t in turns} - {None}
            cost, audit = cheapest_repair("".join(map("".join, zip(initials, faults))), known)
            out.append({
                "id": key, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:])), "cost": cost, "audit": audit,
                "edits": [{"position": i, "row": None if at is None else turns[at]["row"], "role": role, "edit": letter}
                          for i, (at, role, letter) in enumerate(repaired_roles(initials, audit))]})
        edit = pa.struct([("position", pa.int64()), ("row", pa.int64()), ("role", pa.string()), ("edit", pa.string())])
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            b.schema.field("id"), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
            ("audit", pa.string()), ("edits", pa.list_(edit))]))


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair conversations at the least cost. Returns a report and the repaired turns.

    The report has one row per conversation: ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault: no text, role and text seen earlier,
    no final ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (K keep, R change the role, D delete, I insert; of equally cheap repairs the first in ASCII order).
    The turns have the key, ``position`` from 0, ``role``, ``text`` and ``edit``.

    Turns follow each other by number, nulls first, then by role and text. Null roles and texts count as empty,
    roles count by their first letter. Rows without a key are left out; an empty table gives empty results; other
    columns are ignored. One task sees all turns of a conversation, but not their texts.
    """
    rows = with_row_keys(turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]))
    # A digest and the ends of a text stand for it here.
    marks = F.struct("turn", "role", F.left("text", F.lit(64)).alias("head"), F.md5(F.col("text").cast("binary")).alias("digest"), F.col(ROW).alias("row"),
                     F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list(marks)).alias("turns"))
    whole = whole.select("id", F.transform("turns", lambda t: t.dropFields("head")).alias("turns"))
    kind = rows.schema["id"].dataType.simpleString()
    plans = saved(whole.mapInArrow(_plans, f"id {kind}, {REPORT}, {EDITS}"), "repairs")
    edits = plans.select("id", F.explode("edits").alias("e")).select("id", "e.position", "e.row", F.col("e.role").alias("new_role"), "e.edit")
    stay = edits.where("row is not null").join(rows.select(F.col(ROW).alias("row"), "role", "text"), "row")
    new = edits.where("row is null").select("id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    repaired = stay.select("id", "position", F.coalesce("new_role", "role").alias("role"), "text", "edit").unionByName(new)
    return plans.drop("edits").withColumnRenamed("id", key), repaired.withColumnRenamed("id", key)
