from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from ledgerpulse.llm.chat import CONTROLS, Node, Template, TemplateError, escape, format_conversations, read_turns, unescape

#: Made-up turns that are full of pieces of control strings.
HOSTILE = st.lists(st.sampled_from([*CONTROLS, "\\", ".", "<", "/", "[", "]", ">", "s", "INST", "\n", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "system", "assistant", ""]) | HOSTILE.filter(lambda r: r != "assistant"), HOSTILE), max_size=5))
def test_turns_and_learnable_text_are_read_back(turns):
    out = Template().render(turns=[{"role": role, "text": text} for role, text in turns])
    assert read_turns(out.text) == turns
    assert [unescape(out.text[a:b]) for a, b in out.generated] == [text for role, text in turns if role == "assistant"]


@given(HOSTILE)
def test_escaped_text_has_no_control_string(text):
    assert not any(control in escape(text) for control in CONTROLS)
    assert unescape(escape(text)) == text


def test_constants_are_folded():
    assert Template("a{{ 'b' ~ 'c'|upper }}{% if 'x' == 'y' %}no{% else %}{% if 'x' != 'y' %}d{% endif %}{% endif %}").tree == Node(
        "block", (Node("constant", ("abCd",)),))


def test_values_loops_and_conditions():
    template = Template("{% for t in turns %}{{ t.role }}:{{ t.text|trim }}{% if t.last == 'yes' %}.{% else %}, {% endif %}{% endfor %}{{ none.at.all }}")
    assert template.render(turns=[{"role": "a", "text": " b "}, {"role": 1, "last": "yes"}]).text == "a:b, 1:."


@pytest.mark.parametrize("source", ["{% if a %}", "{% endfor %}", "{{ a b }}", "{{ a|open }}", "{{ }}", "{{ a.__class__() }}", "{% while a %}", "{{ a == }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_objects_are_out_of_reach():
    assert Template("{{ text.__class__ }}{{ __builtins__ }}").render(text="x").text == ""


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x"), (None, 0, "user", "\U0001f600")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns", "2 as chat")
    found = {r.conv_id: r for r in format_conversations(chats).collect()}
    assert read_turns(found[1].formatted) == [("", ""), ("user", "a"), ("assistant", "b")]
    assert [found[1].formatted[g.start:g.end] for g in found[1].generated] == ["b"]
    assert read_turns(found[2].formatted) == [("user", "x")] * 2
    assert read_turns(found[None].formatted) == [("user", "\U0001f600")]
    assert format_conversations(chats.limit(0)).count() == 0
