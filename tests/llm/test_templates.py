"""Tests for template rendering, constant folding and error handling."""

import pytest

from tonewatch.llm.template_syntax import Constant, Name, Output, TemplateError
from tonewatch.llm.templates import Template

# Synthetic conversation for these tests.
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Héllo 🙂"},
]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {# note #}b", "a b"),
        ("a \n {{- 1 + 2 -}} \n b", "a3b"),
        ("{{ '}}' ~ \"%}\" ~ '\\n' }}", "}}%}\n"),
        ("{{ messages[0].content | trim | upper }}", "BE BRIEF."),
        ("{{ '<' + messages[-1]['role'] | capitalize + '>' }}", "<Assistant>"),
        ("{{ messages[1:] | length }}{{ 'abc'[:2] }}{{ 'abc'[1:2] }}", "2abb"),
        ("{{ missing }}{{ messages[9].role }}{{ missing | default('?') }}", "?"),
        ("{{ 5 - 2 - 1 }} {{ 1 + 7 % 4 }}", "2 4"),
        ("{{ missing is not defined and not 1 == 2 }}", "True"),
        ("{{ missing or 'b' }}{{ missing and raise_exception('no') }}", "b"),
        ("{{ 'x' if 'user' not in ['a', messages[1].role] else 'y' }}", "y"),
        ("{% if missing %}a{% elif messages %}b{% else %}c{% endif %}", "b"),
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2,3",
        ),
        (
            "{% set x = 1 %}{% for m in [7] %}{% set x = m %}{{ x }}{% endfor %}{{ x }}",
            "71",
        ),
        ("{{ messages[1] | tojson }}", '{"role": "user", "content": "Hi"}'),
    ],
)
def test_renders_expected_text(source, expected):
    assert Template(source).render(MESSAGES).text == expected


def test_constants_are_folded():
    conditional = "{% if mode == 'a' %}{{ 'x' | upper }}{% else %}{{ y }}{% endif %}"
    source = "{{ bos ~ '[' }}" + conditional + "]{{ z }}"
    template = Template(source, {"bos": "<s>", "mode": "a"})
    assert template.tree == (Output(Constant("<s>[X]")), Output(Name("z")))


def test_reassigned_constant_is_not_folded():
    assert Template("{{ x }}{% set x = 2 %}{{ x }}", {"x": 1}).render([]).text == "12"


def test_dead_branch_is_eliminated_without_raising():
    assert (
        Template("{% if tools %}{{ tools | length }}{% endif %}", {"tools": None}).tree
        == ()
    )


def test_generation_spans_use_code_point_offsets_and_ignore_nesting():
    generation_block = "{% generation %}{{ messages[2].content }}{% endgeneration %}"
    rendering = Template(
        "é{% generation %}"
        + generation_block
        + "!{% endgeneration %}."
        + generation_block
    ).render(MESSAGES)
    assert rendering.generated == [(1, 9), (10, 17)]


def test_chunked_rendering_matches_full_rendering():
    template = Template(
        "{% set mark = '#' %}<{% for m in messages %}{{ mark if loop.first }}"
        "{{ loop.index0 }}/{{ loop.length }}{{ m.role }}{{ '.' if loop.last }}{% endfor %}>"
    )
    chunks = [template.render(MESSAGES[i : i + 1], i, 2 - i).text for i in range(3)]
    assert (
        "".join(chunks)
        == template.render(MESSAGES).text
        == "<#0/3system1/3user2/3assistant.>"
    )


def test_template_that_indexes_messages_requires_full_conversation():
    template = Template("{% for m in messages %}{{ messages[0].role }}{% endfor %}")
    with pytest.raises(TemplateError, match="whole"):
        template.render(MESSAGES, n_before=1)


def test_python_attributes_are_inaccessible():
    source = "{{ messages.__class__ }}{{ ''.__class__.__mro__ }}{{ messages[0].items }}"
    assert Template(source).render(MESSAGES).text == ""


@pytest.mark.parametrize(
    "source",
    [
        "{{ __import__('os') }}",
        "{{ messages.pop() }}",
        "{{ 'a' | attr('upper') }}",
        "{{ 'a' * 9 }}",
        "{{ '%9s' % 1 }}",
        "{{ 1 + 'a' }}",
        "{% include 'other' %}",
        "{% if 1 %}",
        "{% endfor %}",
        "{{ 1 +",
        "{{ (1 }}",
        "{{ }}",
        "{{ raise_exception('refused') }}",
    ],
)
def test_invalid_template_raises_template_error(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)
