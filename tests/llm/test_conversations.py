"""Conversation repair against a plain search over all edits, on made-up turns."""

import heapq
import random
import re

from tillroll.llm.conversations import MUST_GO, RepairedConversations, cheapest_edits, conversation_digests

SOUND = re.compile("(s?(ua)+)?")


def _searched(kinds):
    """Cheapest, then ASCII-least edits: an ordered search over (cost, edits, turns done, roles so far)."""
    seen, queue = set(), [(0, "", 0, "")]
    while queue:
        cost, edits, row, roles = heapq.heappop(queue)
        if row == len(kinds) and SOUND.fullmatch(roles):
            return cost, edits
        # only the last role and whether there is any matter for what may follow
        if (row, roles[-1:]) in seen:
            continue
        seen.add((row, roles[-1:]))
        chat = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", row, roles + chat))
        if row == len(kinds):
            continue
        heapq.heappush(queue, (cost + 3, edits + "D", row + 1, roles))
        if (kind := kinds[row]) != MUST_GO:
            heapq.heappush(queue, (cost + 2 + kind % 2, edits + "R", row + 1, roles + chat))
            own = "sua?"[kind // 2]
            if own == chat or own == "s" and not roles:
                heapq.heappush(queue, (cost + kind % 2, edits + "K", row + 1, roles + own))


def test_edits_equal_those_of_a_full_search():
    random.seed(4)
    for n in [*range(9)] * 60 + [30, 90]:
        kinds = bytes(random.choices(range(9), [2, 1, 6, 2, 6, 2, 1, 1, 3], k=n))
        assert cheapest_edits(kinds) == _searched(kinds), kinds


def _repaired(spark, rows):
    return RepairedConversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int"))


def _reports(found):
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return {r.conv_id: tuple(r[n] for n in names) for r in found.report().collect()}


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),  # sound
        (2, 0, "user", "Yes."), (2, 0, "user", "Yes."), (2, 3, "user", " \t"), (2, 5, "assistant", "cut of"),
        (3, None, "user", "One."), (3, 2, None, "Two."), (3, 1, "user", None),
        (4, 1, "tool", ""), (None, 7, "user", "Alone."),
    ]
    found = _repaired(spark, [(*row, 5) for row in rows])
    assert _reports(found) == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 7, "KDDK"),
        3: (0, 1, 0, 0, 2, 5, "KDR"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    after = {}
    for r in found.turns_after().orderBy("place").collect():
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    assert after == {
        1: [(role, text) for _, _, role, text in rows[:3]],
        2: [("user", "Yes."), ("assistant", "cut of")],
        3: [("user", "One."), ("assistant", "Two.")],
        None: [("user", "Alone."), ("assistant", "")],
    }


def test_a_very_long_conversation_and_none(spark):
    import hashlib

    lines = [("user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(25_000)]
    found = _repaired(spark, [(9, k, *line, 0) for k, line in enumerate(lines)])
    assert _reports(found) == {9: (0, 0, 0, 0, 0, 0, "K" * 25_000)}
    digest = conversation_digests(found.turns_after()).collect()
    assert [tuple(r) for r in digest] == [(9, hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest())]
    none = _repaired(spark, [])
    assert none.report().count() == none.turns_after().count() == conversation_digests(none.turns_after()).count() == 0
