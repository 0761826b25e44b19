import random
import re

import pytest

from perkflow.llm import dialogues
from perkflow.llm.dialogues import repaired

SOUND = re.compile(r"(s?(ua)+)?")
FAULTS = ("blank", "duplicate", "truncated")


def faults_by_hand(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = re.sub(r"[ \t-\r]+", "", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def repair_by_hand(turns):
    """The cheapest of all edits whatsoever: (cost, letters, repaired turns)."""
    faults, best = faults_by_hand(turns), (3 * len(turns), "D" * len(turns), [])

    def go(i, cost, edits, left):
        nonlocal best
        if (cost, edits) > best[:2] and cost >= best[0]:
            return
        if i == len(turns) and SOUND.fullmatch("".join(r[:1] or "-" for r, _ in left)):
            best = min(best, (cost, edits, left))
        for role in ("user", "assistant"):
            go(i, cost + 2, edits + "I", [*left, (role, "")])
        if i < len(turns):
            _, role, text = turns[i]
            go(i + 1, cost + 3, edits + "D", left)
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                go(i + 1, cost + more, edits + "K", [*left, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + 2 + more, edits + "R", [*left, (other, text)])

    go(0, 0, "", [])
    return best


def check(spark, rows):
    """Compare the repairs of made-up turns with those found by trying all edits."""
    report, turns = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    report, left = {r.conv_id: r for r in report.collect()}, {}
    for t in sorted(turns.collect(), key=lambda t: (t.conv_id is not None, t.conv_id, t.position)):
        left.setdefault(t.conv_id, []).append((t.role, t.text))
        assert t.position == len(left[t.conv_id]) - 1
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert report.keys() == talks.keys()
    for conv, own in talks.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, expected = repair_by_hand(own)
        r, numbers = report[conv], [t[0] for t in own if t[0] is not None]
        assert (r.cost, r.audit, left.get(conv, [])) == (cost, audit, expected), own
        assert [r[f] for f in FAULTS] == [faults_by_hand(own).count(f) for f in FAULTS]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def made_up(seed, talks, most):
    rng = random.Random(seed)
    for conv in range(talks):
        for turn in range(rng.randrange(1, most + 1)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None, "", "tool"])
            yield conv, rng.choice([turn, turn, turn + 3, None]), role, rng.choice(["Yes.", "No!", "Why", "And? ", "", None, "\t"])


@pytest.mark.parametrize("turns", [256, 1, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, turns):
    monkeypatch.setattr(dialogues, "SEGMENT_TURNS", turns)  # short segments: conversations are joined from parts
    check(spark, [*made_up(turns, 120, 5), (None, 0, "user", "Hello."), (None, 0, "user", "Hello.")])


def test_long_conversation_and_odd_tables(spark):
    n = 3000  # more turns than a segment holds, and over many partitions
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(n)] + [(7, n, "user", "Turn 0.")] * 50
    report, turns = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = report.first()
    assert (row.cost, row.duplicate, row.illegal, row.gaps, row.audit) == (150, 50, 49, 0, "K" * n + "D" * 50)
    assert [t.text for t in turns.orderBy("position").collect()] == [r[3] for r in rows[:n]]
    assert [t.count() for t in repaired(spark.createDataFrame(rows[:1], "conv_id long, turn long, role string, text string").limit(0))] == [0, 0]
