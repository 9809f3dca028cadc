"""Turning chat turns with tool calls into canonical JSON messages, with built-in functions alone.

A turn has `conv_id`, `turn`, `role` and `text`. An assistant's text may hold calls, and a tool's
text results, in any number and order:

    <tool_call>{"id": "b", "name": "search", "arguments": {...}, "after": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

`after` names the calls whose results this one needs. Canonical JSON has sorted keys and no white
space between its tokens, so messages that mean the same are the same text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    to_json,
    when,
)

from beatbook.llm.json_schema import Schema, matches_schema
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import lookup_join
from beatbook.operators.ordered import running_total
from beatbook.sources.scratch import materialize, releasing_shuffles

PART_MESSAGES = 4096

# The blocks in each role's text. One that is never closed runs to the end.
_BLOCK_PATTERNS = {
    "assistant": r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)",
    "tool": r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)",
}
_TURN_KEY = ("conv_id", "turn", "version")
_BLOCK_KEY = (*_TURN_KEY, "place")


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per message: `conv_id`, `turn`, `version`, `step`, `message` and its `problems`.

    Ordered by the first four, each turn's prose comes first, then its calls in topological order,
    each followed by its result wherever that was delivered. Calls that can start together keep
    their written order. `tools` has the JSON Schema of each tool's arguments.

    Nothing is dropped but exact repeats of a turn. Different turns with one number are told apart
    by `version`, a hash, and null ids and numbers are values like any other. A null role or text is
    JSON null, and other columns are not read. If calls or results share an id, the earliest counts.
    The problems of a call are 'malformed_call', 'unknown_tool', 'invalid_arguments',
    'duplicate_id', 'unmet_dependency', 'dependency_cycle', 'missing_result' and 'early_result'. A
    result that no call takes stays in its own turn, as 'malformed_result' or 'unclaimed_result'.
    """
    with releasing_shuffles(turns.sparkSession):
        stored = materialize(_parse_turns(turns))
        calls = materialize(_extract_calls(stored.filter("role = 'assistant'"), tools))
        results = _blocks(stored.filter("role = 'tool'")).selectExpr(
            *_BLOCK_KEY,
            "id",
            "coalesce(to_json(body:content), to_json(raw::variant)) AS content",
        )
        links = materialize(_match_calls_to_results(calls, results))
    return union_all(
        [
            _build_prose_messages(stored),
            _build_call_messages(calls, links),
            _build_result_messages(results, links),
        ]
    )


def _parse_turns(turns: DataFrame) -> DataFrame:
    """Each different turn's `prose`, and the text of its tagged `blocks`."""

    def by_role(function: str) -> str:
        cases = (
            f"WHEN '{role}' THEN {function.format(block)}"
            for role, block in _BLOCK_PATTERNS.items()
        )
        return f"CASE role {' '.join(cases)} END"

    prose = by_role("regexp_replace(text, r'{}', '')")
    blocks = by_role("regexp_extract_all(text, r'{}')")
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .selectExpr(
            *(
                "conv_id",
                "turn",
                "role",
                "xxhash64(role, text IS NULL, text) AS version",
            ),
            f"coalesce({prose}, text) AS prose",
            f"coalesce({blocks}, array()) AS blocks",
        )
    )


def _blocks(turns: DataFrame) -> DataFrame:
    return (
        turns.selectExpr(
            "* EXCEPT (prose, blocks)", "posexplode(blocks) AS (place, raw)"
        )
        .selectExpr("*", "try_parse_json(raw) AS body")
        .selectExpr("*", "try_cast(body:id AS string) AS id")
    )


def _extract_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per call, with its `step` in its turn and what can be wrong with it alone."""
    needs = "array_compact(coalesce(try_variant_get({}, '$.after', 'array<string>'), array()))"
    nodes = f"""transform(transform(blocks, raw -> try_parse_json(raw)), (body, place) -> struct(
        place, try_variant_get(body, '$.id', 'string') AS id, {needs.format("body")} AS needs))"""
    # Kahn's algorithm. Calls of earlier turns are done, so only the turn's own can hold one up.
    is_free = "NOT arrays_overlap(node.needs, array_compact(state.waiting.id))"
    ordered = f"""aggregate(nodes, struct(nodes AS waiting, slice(nodes, 1, 0) AS done),
        (state, _) -> struct(
            filter(state.waiting, node -> NOT ({is_free})) AS waiting,
            concat(state.done, filter(state.waiting, node -> {is_free})) AS done))"""
    sorted_turns = (
        turns.filter("size(blocks) > 0")
        .selectExpr("*", f"{nodes} AS nodes")
        .selectExpr("* EXCEPT (nodes)", f"{ordered} AS kahn")
    )
    # Some chat formats write the arguments as a string that holds JSON.
    arguments = expr(
        "coalesce(try_parse_json(try_cast(body:arguments AS string)), body:arguments)"
    )
    valid = lit(None).cast("boolean")
    for name, schema in tools.items():
        valid = when(
            col("name") == name, matches_schema(col("arguments"), schema)
        ).otherwise(valid)
    return (
        _blocks(sorted_turns)
        .withColumns(
            {"name": expr("try_cast(body:name AS string)"), "arguments": arguments}
        )
        .withColumn("valid", valid)
        .selectExpr(
            *(*_BLOCK_KEY, "id", "name", "valid", f"{needs.format('body')} AS needs"),
            "coalesce(to_json(arguments), to_json(raw::variant)) AS arguments",
            "2 * int(array_position(concat(kahn.done, kahn.waiting).place, place)) - 1 AS step",
            "array_contains(kahn.waiting.place, place) AS stuck",
        )
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """For each id of a conversation, where its earliest `call` and its earliest `result` stand."""
    key = ["conv_id", "id"]
    first_calls = aggregate(
        calls.filter("id IS NOT NULL"),
        key,
        "min(struct(turn, version, place, step)) AS call",
    )
    first_results = aggregate(
        results, key, "min(struct(turn, version, place)) AS result"
    )
    # Both sides have each key once, so the hash tables are evenly filled.
    return lookup_join(first_calls, first_results.hint("shuffle_hash"), key)


def _build_prose_messages(turns: DataFrame) -> DataFrame:
    spoken = turns.filter(r"size(blocks) = 0 OR prose RLIKE '\\S'")
    message = _build_json_object(
        content=_to_json_value("prose"), role=_to_json_value("role")
    )
    return spoken.select(
        *_TURN_KEY, lit(0).alias("step"), message, _build_problems_column()
    )


def _build_call_messages(calls: DataFrame, links: DataFrame) -> DataFrame:
    needed = calls.selectExpr(*_BLOCK_KEY, "explode(needs) AS id")
    unmet = (
        lookup_join(needed, links, ["conv_id", "id"])
        .filter("call IS NULL OR call.turn > turn")
        .selectExpr(*_BLOCK_KEY, "true AS unmet")
        .distinct()
    )
    call = _build_json_object(
        arguments=col("arguments"), id=_to_json_value("id"), name=_to_json_value("name")
    )
    is_first = "call <=> struct(turn, version, place, step)"
    problems = _build_problems_column(
        malformed_call="id IS NULL OR name IS NULL",
        unknown_tool="name IS NOT NULL AND valid IS NULL",
        invalid_arguments="NOT valid",
        duplicate_id=f"id IS NOT NULL AND NOT {is_first}",
        unmet_dependency="unmet",
        dependency_cycle="stuck",
        missing_result=f"{is_first} AND result IS NULL",
        early_result=f"{is_first} AND result.turn < turn",
    )
    return lookup_join(
        lookup_join(calls, unmet, _BLOCK_KEY), links, ["conv_id", "id"]
    ).select(
        *_TURN_KEY,
        "step",
        _build_json_object(role=lit('"assistant"'), tool_call=call),
        problems,
    )


def _build_result_messages(results: DataFrame, links: DataFrame) -> DataFrame:
    taken = "result <=> struct(turn, version, place)"
    return lookup_join(results, links, ["conv_id", "id"]).select(
        "conv_id",
        expr(f"if({taken}, call.turn, turn) AS turn"),
        expr(f"if({taken}, call.version, version) AS version"),
        expr(f"if({taken}, call.step, place) + 1 AS step"),
        _build_json_object(
            content=col("content"),
            role=lit('"tool"'),
            tool_call_id=_to_json_value("id"),
        ),
        _build_problems_column(
            malformed_result="id IS NULL",
            unclaimed_result=f"id IS NOT NULL AND NOT {taken}",
        ),
    )


def _to_json_value(name: str) -> Column:
    return coalesce(to_json(col(name).cast("variant")), lit("null"))


def _build_json_object(**members: Column) -> Column:
    """The `message` whose members are the given JSON texts, with its keys sorted."""
    pairs = [concat(lit(f'"{key}":'), members[key]) for key in sorted(members)]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}")).alias("message")


def _build_problems_column(**conditions: str) -> Column:
    found = [when(expr(condition), lit(name)) for name, condition in conditions.items()]
    return array_compact(array(*found).cast("array<string>")).alias("problems")


def build_transcripts(
    messages: DataFrame, part_messages: int = PART_MESSAGES
) -> DataFrame:
    """Join the messages into one JSON `transcript` per `conv_id` and `part`, with its `problems`.

    A conversation of up to `part_messages` messages is part 0. A longer one is cut into parts of
    about that size between its turns, so that no row must hold it whole; part numbers ascend but
    may have gaps. Very many versions of one turn, such as all rows without ids, are cut by
    `version`. To size the parts, a first pass reads the messages' `conv_id` and `turn`.
    """
    sizes = aggregate(messages, ["conv_id", "turn"], "count(*) AS n")
    totals = running_total(
        sizes, ["conv_id"], "turn", "n", stretch=f"turn div {part_messages}"
    )
    # Few turns lie beyond a first part. Listing only those usually spares the messages a shuffle.
    beyond = materialize(totals.filter(f"running_total > {part_messages}"))
    part = f"(running_total - n) div {part_messages} + pmod(version, ceil(n / {part_messages}))"
    listed = "array_sort(collect_list(struct(turn, version, step, message))).message"
    return aggregate(
        lookup_join(messages, beyond, ["conv_id", "turn"]),
        ["conv_id", f"coalesce({part}, 0) AS part"],
        f"""concat('{{"messages":[', array_join({listed}, ','), ']}}') AS transcript""",
        "count(*) AS n_messages",
        "array_sort(array_distinct(flatten(collect_set(problems)))) AS problems",
    )
