"""Prompts and completions of made-up conversation pairs."""

from __future__ import annotations

from docketframe.llm.preference import CLOSE, format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string, prompt string"


def conversation(pair, side, *turns):
    return [(pair, side, i, role, text, "x") for i, (role, text) in enumerate(turns)]


def test_common_turns_are_rendered_once(spark):
    start = [("system", "Be kind."), ("user", "Hi 🙂")]
    rows = conversation(1, "chosen", *start, ("assistant", "Hello!"), ("user", "Bye"), ("assistant", "Bye!"))
    rows += conversation(1, "rejected", *start, ("assistant", "What?"))
    rows += conversation(2, "chosen", *start, ("assistant", None)) * 2 + conversation(2, "rejected", *start, ("assistant", ""))
    rows += conversation(3, "chosen", ("user", "alone <|im_end|>")) + [(3, None, 0, "user", "y", None), (None, "chosen", None, None, None, None)]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    assert one.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi 🙂<|im_end|>\n" and one.common_turns == 2
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["Hello!" + CLOSE, "Bye!" + CLOSE]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["What?" + CLOSE]
    assert (found[2].common_turns, found[2].chosen, found[2].rejected, found[2].chosen_spans) == (3, "", "", [])
    assert (found[3].prompt, found[3].rejected) == ("", "") and "< |im_end|>" in found[3].chosen
    assert set(found) == {1, 2, 3, None}
    assert format_preferences(spark.createDataFrame([], SCHEMA)).collect() == []
