"""Prefix trie and structure repair of conversations, held against brute force. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from scorewright.llm import chat_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
EMPTY = hashlib.sha256(b"").hexdigest()


def openings(conversations):
    """The rows of prefix_trie, from a dict of turn lists, by comparing everything with everything."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, members in nodes.items():
        subtree = [n for n in nodes if n[:len(node)] == node]
        childless = [n for n in subtree if not any(len(m) > len(n) and m[:len(n)] == n for m in subtree)]
        ends = sorted(c for c in members if len(conversations[c]) == len(node))
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                  sum(len(n) == len(node) + 1 for n in subtree), len(childless),
                  sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def found(df):
    return [tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]


def table(spark, conversations):
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def test_openings_match_brute_force(spark):
    rng = random.Random(7)
    talk = {}
    for c in range(400):
        near = talk.get(rng.randrange(c), []) if c else []
        talk[c * 37] = near[:rng.randrange(9)] + [("user" if rng.random() < 0.5 else "assistant", rng.choice(["", "é", "hello", "yes ☃"])) for _ in range(rng.randrange(7))]
    talk |= {100_000 + i: [("user", "hi"), ("assistant", "hello")] for i in range(300)}  # a hot conversation over several id blocks
    talk[5] = [("user", str(i % 3)) for i in range(150)]
    talk[6] = [("user", str(i % 3)) for i in range(149)]
    ids = spark.createDataFrame([(c,) for c in talk], "conv_id long")
    rows = found(prefix_trie.prefix_trie(table(spark, talk), ids))
    assert len(rows) == len(set(rows)) and set(rows) == openings(talk)


def test_odd_turns(spark):
    """Nulls count as empty, null turns come first, repeated rows are turns, rows without an id are left out."""
    rows = [(1, None, None, "b", 0), (1, 0, "user", None, 0), (2, 3, "", "b", 1), (2, 4, "user", "", 1), (2, 4, "user", "", 1), (None, 0, "user", "x", 2)]
    df = spark.createDataFrame(rows, TURNS + ", path long")
    rows = found(prefix_trie.prefix_trie(df))
    assert set(rows) == openings({1: [("", "b"), ("user", "")], 2: [("", "b"), ("user", ""), ("user", "")]})
    assert found(prefix_trie.prefix_trie(df.where("false"))) == []
    turnless = found(prefix_trie.prefix_trie(df.where("false"), df.select("conv_id")))
    assert turnless == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())]


def test_exit_nodes_match_the_longest_common_opening():
    rng = random.Random(3)
    symbols = [bytes([i]) * prefix_trie.SYMBOL for i in range(3)]
    strings = [b"".join(rng.choices(symbols, weights=[8, 1, 1], k=rng.randrange(40))) for _ in range(400)]
    trie = prefix_trie.ZFastTrie()
    for i, s in enumerate(strings):
        longest = max((prefix_trie.common_depth(s, other) for other in strings[:i]), default=0)
        node, depth = trie.exit_node(s)
        assert depth == longest and (node.top < depth <= node.end or depth == 0)
        assert trie.insert(s, []).end * prefix_trie.SYMBOL == len(s)
    assert len(trie.by_handle) == len(trie.nodes) - 1


def aligned_repair(initials, faults):
    """Cheapest edits by aligning the turns with every well-formed role string in reach."""
    n, best = len(initials), None
    for roles in ["", *(s + "ua" * k for s in ("", "s") for k in range(1, n + 2))]:
        cells = {(0, 0): (0, "")}
        for i, j in itertools.product(range(n + 1), range(len(roles) + 1)):
            options = []
            if j and roles[j - 1] != "s" and (i, j - 1) in cells:
                options.append((2, "I", cells[i, j - 1]))
            if i and (i - 1, j) in cells:
                options.append((3, "D", cells[i - 1, j]))
            if i and j and (i - 1, j - 1) in cells and faults[i - 1] not in "bd":
                more = faults[i - 1] == "t"
                if initials[i - 1] == roles[j - 1]:
                    options.append((more, "K", cells[i - 1, j - 1]))
                elif roles[j - 1] != "s":
                    options.append((2 + more, "R", cells[i - 1, j - 1]))
            if options:
                cells[i, j] = min((before[0] + cost, before[1] + letter) for cost, letter, before in options)
        if (n, len(roles)) in cells:
            best = min(filter(None, (best, cells[n, len(roles)])))
    return best


def test_repairs_match_alignment_with_every_role_string():
    rng, known = random.Random(11), {}
    for n in [*range(8)] * 40:
        initials, faults = "".join(rng.choices("suax", k=n)), "".join(rng.choices(" btd", weights=[5, 1, 1, 1], k=n))
        found = chat_repair.cheapest_repair("".join(map("".join, zip(initials, faults))), known)
        assert found == aligned_repair(initials, faults), (initials, faults)
        roles = "".join("s" if role is None and initials[at][0] == "s" else (role or {"u": "user", "a": "assistant"}[initials[at]])[0]
                        for at, role, _ in chat_repair.repaired_roles(initials, found[1]))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_every_split_gives_the_same_cell():
    turns = "u s a x ubstutadu a "
    cells = {turns[i:j]: chat_repair.span_cell(turns[i:j], {}) for i in range(0, len(turns), 2) for j in range(i + 2, len(turns) + 2, 2)}
    for span, cell in cells.items():
        assert all(chat_repair.combine(cells[span[:k]], cells[span[k:]]) == cell for k in range(2, len(span), 2))


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!\n"), (1, 1, "assistant", "Hello!\n"), (1, 4, "user", "Why"),
            (2, None, "system", "Be brief."), (2, None, None, " \t"), (2, 5, "assistant", "Ok."), (3, 7, "assistant", "x" * 100_000 + "."), (None, 0, "user", "a."),
            (4, None, "user", None)] + [(9, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(1500)]
    df = spark.createDataFrame(rows, TURNS).selectExpr("*", "text as id", "turn as row")
    report, turns = chat_repair.repair(df)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 1, 1, 1, 3 + 3, "KKDD"), 2: (0, 1, 0, 0, 2, 3 + 2, "DKIK"), 3: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 1, 0, 0, 0, 3, "D"), 9: (0, 0, 0, 0, 0, 0, "K" * 1500)}
    said = {}
    for r in turns.orderBy("conv_id", "position").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    assert said[1] == [("user", "Hi.", "K"), ("assistant", "Hello!\n", "K")]
    assert said[2] == [("system", "Be brief.", "K"), ("user", "", "I"), ("assistant", "Ok.", "K")]
    assert said[3] == [("user", "", "I"), ("assistant", "x" * 100_000 + ".", "K")]
    assert 4 not in said and len(said[9]) == 1500
    assert [t.count() for t in chat_repair.repair(df.where("false"))] == [0, 0]
