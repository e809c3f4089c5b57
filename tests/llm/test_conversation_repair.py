"""Repairs of conversations against an exhaustive search over all edits. All chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from docketframe.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """``(cost, audit, repaired lines)`` by trying edits in order of cost, then of letters."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", at, new[0], (*lines, f"{new}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))
                if role[:1] and role[0] in NEXT[last]:
                    heapq.heappush(heap, (more, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    results = {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
        seen, judged = set(), []
        for _, role, text in turns:
            end = text.strip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        cost, audit, lines = cheapest(judged)
        faults = [fault for _, _, fault in judged]
        results[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            cost,
            audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
        )
    return results


def found(turns, **options):
    reports, repaired = repair_conversations(turns, **options)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    return {
        r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id))
        for r in reports.collect()
    }


def made_up_turns(conversations, longest, seed):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off here", "", "  \n", None, "Ünïcode end .\t", "a: b\nc."]
    rows = []
    for conv_id in [None, *range(conversations)]:
        numbers = sorted(pick.sample(range(2 * longest), pick.randint(1, longest)))
        for n in numbers:
            text = pick.choice(texts + [f"Sentence {n}."] * 8)
            rows.append((conv_id, n, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text, "x"))
            if pick.random() < 0.1:
                rows.append(rows[-1])
        rows.append((conv_id, None, "system", f"First {conv_id}.", "x"))
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_bits", [12, 3])
def test_repairs_are_the_cheapest(spark, block_bits):
    rows = made_up_turns(60, 12, 5)
    assert found(spark.createDataFrame(rows, SCHEMA), block_bits=block_bits) == expected(rows)


def test_a_conversation_over_many_blocks(spark):
    rows = made_up_turns(1, 700, 8)
    assert found(spark.createDataFrame(rows, SCHEMA), block_bits=5) == expected(rows)


def test_empty_table_and_conversations_of_which_nothing_stays(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == {}
    rows = [(1, None, None, None, None), (1, None, "user", " ", None)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == {1: (0, 2, 0, 0, 1, 6, "DD", None)}
