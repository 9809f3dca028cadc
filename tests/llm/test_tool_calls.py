"""Tests for linking, ordering and validating tool calls. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from beatbook.llm.json_schema import matches_schema
from beatbook.llm.tool_calls import link_tool_calls, build_transcripts
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.rows import create_df_from_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}


def call(call_id, *dependencies, name="add", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"n": 1},
        "after": dependencies,
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def generate_dependency_graph():
    rng = random.Random(0)
    dependencies = [
        (f"c{n}", [f"c{m}" for m in range(n) if rng.random() < 0.15]) for n in range(40)
    ]
    rng.shuffle(dependencies)
    return dict(dependencies)


DEPENDENCY_GRAPH = generate_dependency_graph()
INVALID_CONVERSATIONS = {
    "malformed_call": [("assistant", "<tool_call>{'cut off")],
    "unknown_tool": [("assistant", call("a", name="mul")), ("tool", result("a"))],
    "invalid_arguments": [
        ("assistant", call("a", arguments={"n": "1"})),
        ("tool", result("a")),
    ],
    "duplicate_id": [("assistant", call("a") + call("a")), ("tool", result("a"))],
    "unmet_dependency": [
        ("assistant", call("a", "b")),
        ("assistant", call("b", "a")),
        ("tool", result("a") + result("b")),
    ],
    "dependency_cycle": [
        ("assistant", call("a", "b") + call("b", "a")),
        ("tool", result("a") + result("b")),
    ],
    "missing_result": [("assistant", call("a"))],
    "early_result": [("tool", result("a")), ("assistant", call("a"))],
    "malformed_result": [("tool", "<tool_result>[1]</tool_result>")],
    "unclaimed_result": [
        ("assistant", call("a")),
        ("tool", result("a") * 2 + result("z")),
    ],
}
CONVERSATIONS = INVALID_CONVERSATIONS | {
    "sound": [
        ("user", f'Say "é"\n{call("x")}'),
        ("assistant", "On it." + call("b", "a", arguments='{"n": 2}') + call("a")),
        ("tool", result("b", {"z": [1.5, None], "a": {"y": True, "x": "é"}})),
        ("user", "Well?"),
        ("tool", f" {result('a')}\n"),
    ],
    "graph": [
        (
            "assistant",
            "".join(
                call(call_id, *dependencies)
                for call_id, dependencies in DEPENDENCY_GRAPH.items()
            ),
        ),
        *(("tool", result(call_id)) for call_id in sorted(DEPENDENCY_GRAPH)),
    ],
    "odd": [
        (role, text) for role in (None, "assistant", "tool") for text in EDGE_CASE_TEXTS
    ],
    "long": [("assistant", call("a")), ("tool", result("a", "word " * 200_000))],
}


@pytest.fixture(scope="module")
def linked(spark):
    """Return each conversation's transcript and problems, from input with every turn duplicated."""
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(CONVERSATIONS.values())
        for turn, message in enumerate(turns)
    ]
    turns_df = with_conflicting_columns(
        create_df_from_tuples(spark, SCHEMA, rows * 2), "id", "step", "version"
    )
    transcripts = collect_sorted_rows(
        build_transcripts(link_tool_calls(turns_df, TOOLS)),
        "conv_id",
        "transcript",
        "problems",
    )
    return {name: row[1:] for name, row in zip(CONVERSATIONS, transcripts, strict=True)}


def get_messages(linked, name):
    return json.loads(linked[name][0])["messages"]


def test_results_follow_their_calls_in_canonical_json(linked):
    content = {"z": [1.5, None], "a": {"y": True, "x": "é"}}
    expected = [
        {"role": "user", "content": CONVERSATIONS["sound"][0][1]},
        {"role": "assistant", "content": "On it."},
        {
            "role": "assistant",
            "tool_call": {"id": "a", "name": "add", "arguments": {"n": 1}},
        },
        {"role": "tool", "tool_call_id": "a", "content": "done"},
        {
            "role": "assistant",
            "tool_call": {"id": "b", "name": "add", "arguments": {"n": 2}},
        },
        {"role": "tool", "tool_call_id": "b", "content": content},
        {"role": "user", "content": "Well?"},
    ]
    assert linked["sound"] == (to_canonical_json({"messages": expected}), [])


def test_calls_are_topologically_ordered(linked):
    completed_ids = []
    for message in get_messages(linked, "graph"):
        if message["role"] == "tool":
            completed_ids.append(message["tool_call_id"])
        else:
            assert set(DEPENDENCY_GRAPH[message["tool_call"]["id"]]) <= set(
                completed_ids
            )
    assert (
        sorted(completed_ids) == sorted(DEPENDENCY_GRAPH) and linked["graph"][1] == []
    )


@pytest.mark.parametrize("problem", INVALID_CONVERSATIONS)
def test_reports_problem_without_dropping_messages(linked, problem):
    assert linked[problem][1] == [problem]
    assert len(get_messages(linked, problem)) == sum(
        t.count("<tool_") for _, t in INVALID_CONVERSATIONS[problem]
    )


def test_preserves_edge_case_and_long_texts(linked):
    assert [
        (m["role"], m["content"]) for m in get_messages(linked, "odd")
    ] == CONVERSATIONS["odd"]
    assert get_messages(linked, "long")[1]["content"] == "word " * 200_000


def test_splits_long_conversations_and_null_id_rows_into_parts(spark):
    rows = [(1, n, "user", str(n)) for n in range(100)]
    rows += [(None, None, "user", str(n)) for n in range(100)]
    parts_df = build_transcripts(
        link_tool_calls(create_df_from_tuples(spark, SCHEMA, rows), {}),
        part_messages=10,
    )
    actual = collect_sorted_rows(
        parts_df, "conv_id", "part", "n_messages", "transcript"
    )
    assert sum(row[2] for row in actual) == 200 and max(row[2] for row in actual) <= 20
    texts = [
        m["content"] for row in actual if row[0] for m in json.loads(row[3])["messages"]
    ]
    assert texts == [str(n) for n in range(100)]


def test_empty_input_returns_empty_output(spark):
    assert build_transcripts(
        link_tool_calls(create_df_from_tuples(spark, SCHEMA, []), TOOLS)
    ).isEmpty()


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        (
            {"type": "integer", "minimum": 1, "maximum": 3},
            [1, 3.0],
            [0, 4, 1.5, "2", True, None],
        ),
        ({"type": ["string", "null"], "maxLength": 2}, ["aé", None], ["abc", 1]),
        ({"minLength": 2, "pattern": "^a"}, ["ab", 1], ["a", "ba"]),
        (
            {"enum": ["a", 1, {"y": 1, "x": 2}]},
            ["a", 1, {"x": 2, "y": 1}],
            ["1", True, None],
        ),
        (
            {"items": {"type": "number"}, "minItems": 1},
            [[1, 2.5], "no array"],
            [[], [1, None]],
        ),
        (
            {
                "required": ["a.b"],
                "properties": {"a.b": {}},
                "additionalProperties": False,
            },
            [{"a.b": None}, 5],
            [{}, {"a.b": 1, "c": 1}],
        ),
        (
            {
                "properties": {"a": {"type": "boolean"}},
                "additionalProperties": {"type": "array"},
            },
            [{}, {"a": False, "b": []}],
            [{"a": None}, {"b": {}}],
        ),
    ],
)
def test_schema_keywords(spark, schema, good, bad):
    values_df = create_df_from_tuples(
        spark, "n int, json string", enumerate(map(json.dumps, good + bad))
    )
    validated_df = values_df.select("n", matches_schema(parse_json("json"), schema))
    assert [is_valid for _, is_valid in collect_sorted_rows(validated_df)] == [
        True
    ] * len(good) + [False] * len(bad)


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(col("value"), {"items": {"oneOf": []}})
