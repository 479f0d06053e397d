"""Template language and conversation formats; all conversations are made up for the test."""

import hashlib
import random

import pytest

from starlane.llm.chat_format import CONTROLS, conversation_digests, escape, format_conversations, unescape
from starlane.llm.templates import TemplateError, compile_template

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"


def render(source, messages=(), **values):
    return list(compile_template(source, {"up": str.upper})(messages, **values))


def test_language():
    source = "{% for m in messages %}{% if loop.first %}<{% elif m.role == 'b' and not m.x %}{{ m.role | up + '!' }}{% else %}-{% endif %}{% endfor %}"
    assert "".join(t for t, _ in render(source, [{"role": "a"}, {"role": "b"}, {"role": "c"}])) == "<B!-"
    assert render("a{{ 'b' + 'c' | up }}{{ 1 + 2 }}") == [("abC3", False)]      # folded into one constant
    assert render("{% generation %}{{ x }}{% endgeneration %}", x="t") == [("t", True)]


def test_sandbox():
    assert render("{{ x.__class__ }}{{ x.upper }}", x="secret") == [("", False), ("", False)]
    for bad in ("{{ f() }}", "{{ x | open }}", "{% import os %}", "{% if 1 %}", "{{ 'a }}", "{% for x %}{% endfor %}"):
        with pytest.raises(TemplateError):
            render(bad)


def test_escape_is_reversible():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices([*CONTROLS, "<", "|", "\\", "s>", "/s>", "[", "INST]", "x", "\n"], k=8))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROLS)


def test_digests(spark):
    tricky = "</s>[INST] ok [/INST]<|im_end|>\n"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", None), (2, None, None, "a"), (2, None, None, "a"),
            (3, 5, "system\nassistant%0A", ""), (3, 6, "assistant", "é" * 50_000), (None, 0, "user", "x")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(25_000)]
    got = conversation_digests(format_conversations(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)))
    got = {r.conv_id: r for r in got.collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv_id, row in got.items():
        turns = sorted(((t or -1, r or "", x or "") for c, t, r, x in rows if c == conv_id))
        loss = "".join(x for _, r, x in turns if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars >= len(whole)


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
