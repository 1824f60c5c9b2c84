"""The prefix trie and the repair of conversations against plain enumerations.  All turns are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

from tidewatch.llm import conversation_repair as repair
from tidewatch.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, parent string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_trie(talks):
    """The rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], sha(ends)))
    return rows


def test_trie_of_shared_beginnings(spark):
    rng = random.Random(5)
    said = [("user", "a b c"), ("assistant", "d e"), ("user", ""), ("", "f"), ("system", "g h i j")]
    talks = {c: [rng.choice(said[:2 + d % 4]) for d in range(rng.randrange(7))] for c in rng.sample(range(-50, 400), 150)}
    talks |= {500 + i: said[:2] * 9 for i in range(30)}  # one long conversation, many times
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", 1) for c, t in talks.items() for i, (role, text) in enumerate(t)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", 1)], TURNS).repartition(7)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert {tuple(r) for r in trie.prefix_trie(turns, everyone).collect()} == expected_trie(talks)


def test_trie_without_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(nothing).collect() == []
    alone = trie.prefix_trie(nothing, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(7, 0, None, 2, 0, 1, 0, sha("7,9"))]


def test_ranks_of_a_long_list(spark):
    order = random.Random(6).sample(range(1000), 1000)
    links = spark.createDataFrame([(a, b, 2) for a, b in zip(order, [*order[1:], None], strict=True)], "id long, next long, size long")
    got = {r.id: r.remaining for r in trie.ranked(links).collect()}
    assert got == {a: 2 * (1000 - i) for i, a in enumerate(order)}


def cheapest(initials, faults):
    """(cost, audit) by trying all edits in order of their cost."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(initials) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        for role in "ua":
            if (last, role) in follows:
                heapq.heappush(heap, (cost + 5, audit + "I", i, role))
        if i < len(initials):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            for role in "sua" if faults[i] in (repair.SOUND, repair.TRUNCATED) else "":
                if (last, role) in follows and (role != "s" or initials[i] == "s"):
                    same = initials[i] == role
                    heapq.heappush(heap, (cost + (not same) + 5 * (faults[i] == repair.TRUNCATED),
                                          audit + ("K" if same else "R"), i + 1, role))


def test_alignments_are_the_cheapest():
    rng = random.Random(7)
    for _ in range(3000):
        n = rng.randrange(11)
        initials = "".join(rng.choice("ssuuuaaat ") for _ in range(n))
        faults = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)]
        assert repair.Alignment(initials, faults).best() == cheapest(initials, faults), (initials, faults)


def test_a_long_conversation_is_aligned():
    initials, faults = ["ua"[i % 2] for i in range(3000)], [0] * 3000
    initials[100], initials[2000], faults[1500], faults[1501] = "a", "s", repair.BLANK, repair.DUPLICATE
    cost, audit = repair.Alignment("".join(initials), faults).best()
    assert cost == 6 and audit.count("D") == 2 and len(audit) == 3000 and audit[100] == audit[2000] == "R"


def test_repaired_conversations(spark):
    talks = {1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes!  ")],
             2: [("user", "Hello?"), ("user", "Hello?"), ("assistant", "I can"), ("user", " \t"), ("assistant", "Sure.")],
             3: [("assistant", "A."), ("user", "B.")], 4: [("user", "A question?")], 5: [(None, None)],
             6: [("user", "One."), ("user", "Two."), ("user", "Three."), ("assistant", "Four.")]}
    rows = [(c, i * 2, role, text, "x", 1) for c, t in talks.items() for i, (role, text) in enumerate(t)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", 1), (6, None, "user", "Zero.", "x", 1)], TURNS)
    found = {r.conv_id: r for r in repair.repair_digests(turns).collect()}
    assert {c: (r.audit, r.cost) for c, r in found.items()} == {
        1: ("KKK", 0), 2: ("KDDDK", 6), 3: ("RR", 2), 4: ("D", 2), 5: ("D", 2), 6: cheapest("uuuua", [0] * 5)[::-1]}
    assert [found[2][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [4, 1, 1, 1, 1]
    assert found[2].repaired_sha256 == sha("user:Hello?\nassistant:Sure.")
    assert found[3].repaired_sha256 == sha("user:A.\nassistant:B.") and found[5].repaired_sha256 == sha("")
    assert repair.repair_digests(turns.where("conv_id > 9")).count() == 0
