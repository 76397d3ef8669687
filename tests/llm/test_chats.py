"""Tests for chat formatting. All chats and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from starshelf.llm.chats import format_chats
from starshelf.llm.json_schema import schema_violations
from tests.llm.corpora import has_no_python_udfs, table, with_conflicting_columns
from tests.support import assert_rows

BASE_SCHEMA = "conv_id long, turn long, role string, text string"
SCHEMA = f"{BASE_SCHEMA}, call_id string, tool string, arguments string"
TOOLS = {
    "add": {"properties": {"n": {"type": "integer"}}, "required": ["n"]},
    "any": {},
}


def make_tool_call(conv_id, turn, call_id, arguments='{"n": 1}', tool="add"):
    return conv_id, turn, "assistant", None, call_id, tool, arguments


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, call_id


def summarize_messages(chat_json):
    """Map each tool call to its ID, each tool result to '=<ID>', and other messages to their text."""
    return [
        (
            message["tool_call"].get("id")
            if "tool_call" in message
            else (
                f"={message['tool_call_id']}"
                if "tool_call_id" in message
                else message.get("content")
            )
        )
        for message in json.loads(chat_json)["messages"]
    ]


def make_dependent_arguments(*call_ids):
    return json.dumps({"n": 1, "uses": [f"${{{call_id}}}" for call_id in call_ids]})


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (1, 0, "user", 'é "q"\n'),
        make_tool_call(
            1, 1, "b", '{ "z": [1.50, {"y": null, "x": "\\u00e9"}],\n "n": "${a}" }'
        ),
        make_tool_call(1, 2, "a"),
        (1, 3, "assistant", "wait"),
        *(result(1, 4, "b"), result(1, 5, "a"), result(1, 5, "a")),
        *(make_tool_call(2, 0, "a"), result(2, 1, "x")),
        *(
            make_tool_call(3, 0, "a"),
            result(3, 1, "a"),
            make_tool_call(3, 2, "a"),
            result(3, 3, "a"),
        ),
        *(
            result(4, 0, "a", "one"),
            make_tool_call(4, 1, "a"),
            result(4, 2, "a", "two"),
        ),
        *(
            make_tool_call(5, 0, "a", make_dependent_arguments("b")),
            make_tool_call(5, 1, "b", make_dependent_arguments("a")),
        ),
        *(result(5, 2, "a"), result(5, 3, "b")),
        *(
            make_tool_call(6, 0, "a", make_dependent_arguments("nothing", "a")),
            result(6, 1, "a"),
        ),
        *(
            make_tool_call(7, 0, None, "{cut"),
            make_tool_call(7, 1, None, None, "new"),
            make_tool_call(7, 2, None, '{"n": 0.5}'),
        ),
        *(
            (None, None, None, None),
            (None, 7, "user", ""),
            (None, 2, "user", "long " * 200_000),
        ),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(table(spark, rows, SCHEMA), "json", "slot", "parsed"),
        TOOLS,
    )
    assert has_no_python_udfs(formatted_df)
    return {row["conv_id"]: row for row in formatted_df.collect()}


def test_json_is_canonical(chats):
    second_call_args = {"n": "${a}", "z": [1.5, {"x": "é", "y": None}]}
    messages = [
        {"role": "user", "content": 'é "q"\n'},
        {
            "role": "assistant",
            "tool_call": {"id": "a", "name": "add", "arguments": {"n": 1}},
        },
        {"role": "tool", "tool_call_id": "a", "content": "done"},
        {
            "role": "assistant",
            "tool_call": {"id": "b", "name": "add", "arguments": second_call_args},
        },
        {"role": "tool", "tool_call_id": "b", "content": "done"},
        {"role": "assistant", "content": "wait"},
    ]
    expected_json = json.dumps(
        {"messages": messages}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    assert tuple(chats[1]) == (1, 0, 6, 2, [], expected_json)


@pytest.mark.parametrize(
    ("chat", "order", "problems"),
    [
        (2, ["a", "=x"], ["missing_result", "orphan_result"]),
        (3, ["a", "=a", "a", "=a"], ["duplicate_call"]),
        (4, ["a", "=a", "=a"], ["duplicate_result"]),
        (5, ["b", "=b", "a", "=a"], ["circular_reference"]),
        (6, ["a", "=a"], ["circular_reference", "unknown_reference"]),
        (None, ["long " * 200_000, "", None], []),
    ],
)
def test_reports_problems_without_dropping_messages(chats, chat, order, problems):
    assert (summarize_messages(chats[chat]["json"]), chats[chat]["problems"]) == (
        order,
        problems,
    )


def test_reports_invalid_tool_calls(chats):
    expected = [
        "invalid_arguments add $.n: type",
        "malformed_arguments",
        "missing_call_id",
    ]
    assert chats[7]["problems"] == [*expected, "unknown_tool"]
    calls = [
        message["tool_call"] for message in json.loads(chats[7]["json"])["messages"]
    ]
    assert [call["arguments"] for call in calls] == ["{cut", {}, {"n": 0.5}]


@pytest.mark.usefixtures("salted")
def test_sorts_long_unordered_chat_in_dependency_order(spark):
    rng = random.Random(3)
    call_ids = [f"c{i}" for i in range(60)]
    dependencies = {
        call_id: rng.sample(call_ids[: i // 15 * 15], i // 15)
        for i, call_id in enumerate(call_ids)
    }
    rows = [
        make_tool_call(
            1,
            rng.randrange(20),
            call_id,
            make_dependent_arguments(*dependencies[call_id]),
        )
        for call_id in call_ids
    ]
    rows += [result(1, rng.randrange(20), call_id) for call_id in call_ids]
    parts = format_chats(table(spark, rows, SCHEMA), TOOLS, messages_per_part=50)
    parts = parts.orderBy("part").collect()

    assert [(row["n_messages"], row["problems"]) for row in parts] == [
        (50, []),
        (50, []),
        (20, []),
    ]
    order = [entry for row in parts for entry in summarize_messages(row["json"])]
    assert sorted(order[::2]) == sorted(call_ids) and order[1::2] == [
        f"={call_id}" for call_id in order[::2]
    ]
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id in call_ids
        for dep in dependencies[call_id]
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abcd", "dbca"])
        for text in texts
    ]
    first, second = (
        row["json"]
        for row in format_chats(table(spark, rows, BASE_SCHEMA), {}).collect()
    )
    assert first == second and sorted(summarize_messages(first)) == list("abcd")


def test_empty_input(spark):
    assert_rows(format_chats(table(spark, [], SCHEMA), TOOLS), [])


def test_validates_json_schema_keywords(spark):
    properties = {
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 3},
        "s": {"type": "string", "minLength": 2, "pattern": "^a"},
        "e": {"enum": [1, "x"]},
        "l": {"maxItems": 2, "items": {"additionalProperties": {"type": "boolean"}}},
    }
    schema = {"type": "object", "properties": properties, "required": ["n"]}
    cases = [
        ('{"n": 3.0, "s": "ab", "e": 1.0, "l": [{"k": true}, 5]}', []),
        ('{"n": null}', []),
        (None, []),
        ("[]", ["$: type"]),
        ('{"other": 1}', ["$: required n", "$: additionalProperties"]),
        ('{"n": "2", "e": "1"}', ["$.n: type", "$.e: enum"]),
        ('{"n": 0, "s": "b"}', ["$.n: minimum", "$.s: pattern", "$.s: minLength"]),
        ('{"n": 4, "s": null}', ["$.n: maximum", "$.s: type"]),
        ('{"n": 1, "l": [1, 2, {"k": 0}]}', ["$.l: maxItems", "$.l[].*: type"]),
    ]
    schema |= {"additionalProperties": False}
    violations = schema_violations(F.parse_json("text"), schema, lambda _: F.lit(False))
    assert_rows(table(spark, cases, "text string").select("text", violations), cases)
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(
            F.parse_json("text"), {"items": {"oneOf": []}}, lambda _: F.lit(False)
        )
