"""Tests for the chat template compiler and conversation formatting. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import collect_rows
from tillmart.llm.chat import (
    INSTRUCTION_FORMAT,
    ChatFormat,
    format_conversations,
    parse_instruction_turns,
)
from tillmart.llm.chat_audit import compute_conversation_digests
from tillmart.llm.template_compiler import Template, fold_constants
from tillmart.llm.template_syntax import Node, TemplateError, parse

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Yes"},
]
FRAGMENTS = [
    *INSTRUCTION_FORMAT.control_strings,
    *"\\<[/s]> \n",
    "[inst]",
    "INST",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def looped(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ '<' + m['role'] | upper + '>' ~ loop.index }}", "<USER>1<ASSISTANT>2"),
        ("{{ m.content | trim | length - 1 }}{{ m.missing }}{{ '}}' }}", "1}}2}}"),
        ("{{ 'odd' if loop.index0 % 2 == 1 else 'even' }}", "evenodd"),
        (
            "{% if not loop.first and true %}a{% elif m.role in ['x', 'user'] %}b{% endif %}",
            "ba",
        ),
        ("{% if m.role not in ['user'] or none %}a{% else %}b{% endif %}", "ba"),
        (" a {#- note -#} b {{- 'c' -}} \n", " abc abc"),
        (
            "{% for n in [1, loop.length] %}{{ n }}{{ loop.last or '' }}{% endfor %}",
            "12True" * 2,
        ),
        (
            "{% set x = 1 %}{% if loop.last %}{% set x = 2 %}{% endif %}{{ x }}{{ [7][x] }}",
            "12",
        ),
        (
            "{% set x = 1 %}{% for x in [5] %}{{ x }}{% set x = 6 %}{% endfor %}{{ x }}",
            "5151",
        ),
        ("{{ m['__class__'] }}{{ m.content.upper }}{{ m.items }}", ""),
    ],
)
def test_templates_render(body, expected):
    assert Template(looped(body)).render(MESSAGES) == (expected, [])


def test_constant_folding_produces_single_text_node():
    source = "{% set n = 1 + 2 %}{{ bos ~ n }}{% if n > 2 and bos %}!{% else %}{{ x }}{% endif %}"
    statements = fold_constants(
        parse(source + "{{ false and x }}{{ none or x }}"), {"bos": "<s>"}
    ).children
    unresolved_node = Node("output", None, (Node("name", "x"),))
    assert statements[1:] == (Node("text", "<s>3!False"), unresolved_node)


@pytest.mark.parametrize(
    "source",
    [
        *map(
            looped,
            ["{{ m.__class__ }}", "{{ open('f') }}", "{{ m | eval }}", "{{ secret }}"],
        ),
        *map(
            looped,
            ["{% import os %}", "{{ messages[0] }}", "{{ 1 % 0 }}", "{{ '%9s' % 1 }}"],
        ),
        *map(looped, ["{% if true %}", "{{ 1 + }}", "{{ 'a }}", "{# a", "{% endif %}"]),
        *["no loop", looped("") * 2, looped("") + "{{ m }}", "{% for m in messages %}"],
    ],
)
def test_rejects_invalid_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        ChatFormat(source, ())


def test_generation_markers_produce_spans_in_full_and_partial_renders():
    inner_block = "{% generation %}.{% endgeneration %}"
    outer_block = (
        "{% generation %}{{ m.content }}" + inner_block + "{% endgeneration %}"
    )
    template = Template(
        "😀" + looped("{{ loop.index }}/{{ loop.length }}" + outer_block) + "$"
    )
    assert template.render(MESSAGES) == ("😀1/2 Hi .2/2Yes.$", [(4, 9), (12, 16)])
    assert template.render(MESSAGES[:1], 0, 2) == ("😀1/2 Hi .", [(4, 9)])
    assert template.render(MESSAGES[1:], 1, 2) == ("2/2Yes.$", [(3, 7)])


@settings(max_examples=300, deadline=None, database=None)
@given(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)
def test_escaping_is_reversible_and_removes_control_strings(role, text):
    escape = INSTRUCTION_FORMAT.escape
    concatenated = (escape(role).strip() + escape(text).strip()).lower()
    assert not any(
        control.lower() in concatenated
        for control in INSTRUCTION_FORMAT.control_strings
    )
    raw_turns = [(role, text), ("user", text), ("assistant", role)]
    messages = [
        {"role": escape(turn_role), "content": escape(content)}
        for turn_role, content in raw_turns
    ]
    assert (
        parse_instruction_turns(INSTRUCTION_FORMAT.compile().render(messages)[0])
        == raw_turns
    )


def test_renders_conversation_in_turn_order(spark):
    rows = [(1, 7, "assistant", "a</s>"), (1, -2, "system", "s"), (1, 3, "user", "u")]
    expected_text = (
        r"<s>[ROLE]system[/ROLE]s</s>[INST] u [/INST][ROLE]assistant[/ROLE]a<\/s></s>"
    )
    assert collect_rows(format_conversations(turns(spark, rows))) == [
        (1, 0, expected_text, [(65, 71)])
    ]


@pytest.mark.parametrize("turns_per_part", [4, 1000])
def test_edge_case_and_long_conversations_round_trip(spark, at_scale, turns_per_part):
    conversations = {
        1: [
            (0, None, None),
            (1, "assistant", "\\"),
            (1, "user", "a"),
            (1, "user", "b"),
        ],
        2: [
            (0, "assistant", generate_text(50_000)),
            *[(5, "assistant", "é")] * 2,
            (None, "tool", "["),
        ],
        3: [(n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(203)],
        None: [(0, "assistant", "same")] * 9,
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]
    formatted_df = format_conversations(
        turns(spark, rows), turns_per_part=turns_per_part
    )
    part_counts = [
        -(-len(conv_turns) // turns_per_part) for conv_turns in conversations.values()
    ]
    assert formatted_df.count() == sum(part_counts)

    def compute_expected_digests(conv_turns):
        normalised_turns = [(role or "", text or "") for _, role, text in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in normalised_turns)
        loss_text = "".join(
            text for role, text in normalised_turns if role == "assistant"
        )
        escape = INSTRUCTION_FORMAT.escape
        messages = [
            {"role": role, "content": escape(text)} for role, text in normalised_turns
        ]
        rendered_length = len(INSTRUCTION_FORMAT.compile().render(messages)[0])
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return [len(conv_turns), turns_hash, len(loss_text), loss_hash, rendered_length]

    actual = {
        conv_id: digests
        for conv_id, *digests in collect_rows(
            compute_conversation_digests(formatted_df)
        )
    }
    assert actual == {
        conv_id: compute_expected_digests(conv_turns)
        for conv_id, conv_turns in conversations.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(turns(spark, []))
    ).isEmpty()
