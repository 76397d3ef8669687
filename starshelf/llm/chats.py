"""Convert chat logs with tool use into training examples in a canonical format.

A log has one row per message: `conv_id`, `turn`, `role` and `text`. A tool call also has a
`call_id`, the `tool` and its `arguments` as JSON text. A result has the role 'tool' and the
`call_id` of its call. Arguments reference an earlier result as "${its call id}".

Results can arrive out of order, so they are joined to their calls by id, and calls are sorted in
dependency order. Arguments are validated against the tools' JSON Schemas.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.call_order import topological_order
from starshelf.llm.json_schema import schema_violations
from starshelf.operators.joins import lookup_join, split_by_bitmap_filter
from starshelf.operators.ranking import with_running_total
from starshelf.sources.scratch import materialize, materialize_as_parquet

MESSAGES_PER_PART = 1_000

_FIELDS = ("role", "text", "call_id", "tool", "arguments")
_REFERENCE_PATTERN = r"\$\{([^{}\"]+)\}"


def format_chats(
    log: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return `n_messages`, `n_calls`, `problems` and `json` for each `conv_id` and `part`.

    `tools` maps each tool's name to the schema of its arguments. In the JSON, keys are sorted,
    nulls and whitespace are omitted, and every result directly follows its call. A chat has one
    part, numbered 0, unless it exceeds `messages_per_part` messages and is split into more.

    Invalid messages are flagged, never dropped. A call may be flagged with 'missing_result',
    'duplicate_result', 'unknown_reference', 'circular_reference', 'unknown_tool',
    'malformed_arguments' or 'invalid_arguments', and a result with 'orphan_result'. Messages
    flagged with 'duplicate_call' or 'missing_call_id' keep their log position.

    Null turns sort last, and ties are broken by call id, then by content hash. Exact duplicate rows
    are deduplicated. Rows with a null `conv_id` form one chat. Texts may be null, empty or of any
    length. The tool columns are optional, other columns are ignored, and an empty log returns no
    rows.
    """
    messages = materialize_as_parquet(_parse_messages(log, tools), "messages")
    has_call = F.col("call").isNotNull()
    linked = lookup_join(
        messages.filter(has_call),
        _resolve_call_links(messages.filter(has_call)),
        ["call"],
    )
    messages = linked.unionByName(messages.filter(~has_call), allowMissingColumns=True)

    sort_key = F.struct(
        F.coalesce("anchor", "slot").alias("anchor"),
        F.zeroifnull("depth").alias("depth"),
        "slot.call_id",
        "is_result",
        "slot",
    )
    problems = F.concat("problems", F.coalesce("link_problems", F.array())).alias(
        "problems"
    )
    keyed = messages.select(
        "chat", sort_key.alias("order"), "is_call", problems, "json"
    )
    # Only messages in long chats are numbered and shuffled for the join with their part numbers.
    long_chats = (
        messages.groupBy("chat").count().filter(F.col("count") > messages_per_part)
    )
    long_df, short_df = split_by_bitmap_filter(
        keyed, materialize(long_chats), F.xxhash64("chat")
    )
    parts = _assign_overflow_parts(long_df.select("chat", "order"), messages_per_part)
    long_df = lookup_join(long_df, parts, ["chat", "order"], "left")
    keyed = long_df.unionByName(short_df, allowMissingColumns=True)

    sorted_rows = F.sort_array(
        F.collect_set(F.struct("order", "is_call", "problems", "json"))
    )
    chats = keyed.groupBy("chat", F.zeroifnull("part").alias("part")).agg(
        sorted_rows.alias("all")
    )
    return chats.select(
        "chat.conv_id",
        "part",
        F.size("all").alias("n_messages"),
        F.size(F.array_remove("all.is_call", False)).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten("all.problems"))).alias("problems"),
        F.format_string('{"messages":[%s]}', F.array_join("all.json", ",")).alias(
            "json"
        ),
    )


def _flags(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _parse_messages(log: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Derive row-level fields: message type, log position, references, problems and JSON."""
    log = log.withColumns(
        {name: F.lit(None) for name in _FIELDS if name not in log.columns}
    )
    fields = [F.col(name).cast("string") for name in _FIELDS]
    turn = F.col("turn")
    call_id = F.col("call_id")
    parsed_args = F.col("parsed")
    is_result = F.col("role").eqNullSafe("tool")
    is_call = ~is_result & F.col("tool").isNotNull()
    parsed_df = log.select("conv_id", "turn", *fields).withColumn(
        "parsed",
        F.when(is_call, F.try_parse_json(F.coalesce("arguments", F.lit("{}")))),
    )

    # Variants serialize their keys in sorted order; these struct fields are sorted to match.
    arguments = F.coalesce(parsed_args, F.col("arguments").cast("variant")).alias(
        "arguments"
    )
    tool_call = F.struct(arguments, call_id.alias("id"), F.col("tool").alias("name"))
    message = F.struct(
        F.col("text").alias("content"),
        "role",
        F.when(is_call, tool_call).alias("tool_call"),
        F.when(is_result, call_id).alias("tool_call_id"),
    )
    problems = _flags(
        missing_call_id=(is_call | is_result) & call_id.isNull(),
        unknown_tool=is_call & ~F.col("tool").isin(list(tools)),
        malformed_arguments=is_call & parsed_args.isNull(),
    )
    row_hash = F.xxhash64(*(expr for f in _FIELDS for expr in (F.isnull(f), F.col(f))))
    references = F.regexp_extract_all(
        F.to_json(parsed_args), F.lit(_REFERENCE_PATTERN), 1
    )
    return parsed_df.select(
        # Structs compare equal even with null fields, which makes this join key null-safe.
        F.struct("conv_id").alias("chat"),
        F.when((is_call | is_result) & call_id.isNotNull(), _call_key(call_id)).alias(
            "call"
        ),
        F.struct(
            turn.isNull().alias("last"), turn, call_id, row_hash.alias("hash")
        ).alias("slot"),
        is_call.alias("is_call"),
        is_result.alias("is_result"),
        F.transform(F.array_distinct(references), _call_key).alias("needs"),
        F.concat(problems, _argument_violations(tools)).alias("problems"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
    )


def _call_key(call_id: Column) -> Column:
    return F.struct("conv_id", call_id.alias("call_id"))


def _argument_violations(tools: Mapping[str, Mapping]) -> Column:
    def is_reference(value: Column) -> Column:
        return F.to_json(value).rlike(rf'\A"{_REFERENCE_PATTERN}"\z')

    violations_by_tool = [
        F.when(
            F.col("tool") == name,
            schema_violations(F.col("parsed"), schema, is_reference),
        )
        for name, schema in tools.items()
    ]
    violations = F.coalesce(*violations_by_tool, F.array().cast("array<string>"))
    return F.transform(
        violations, lambda v: F.format_string("invalid_arguments %s %s", "tool", v)
    )


def _resolve_call_links(messages: DataFrame) -> DataFrame:
    """Return each call id's sort position and any problems with its calls, results or references."""
    first_slot = F.min("slot").alias("slot")
    has_duplicates = F.min("slot") != F.max("slot")
    calls = (
        messages.filter("is_call")
        .groupBy("call")
        .agg(first_slot, has_duplicates.alias("reused"))
    )
    calls = materialize(calls)
    results = (
        messages.filter("is_result")
        .groupBy("call")
        .agg(has_duplicates.alias("answered_again"))
    )

    unique_calls = calls.filter(~F.col("reused")).drop("reused")
    deps = materialize(
        messages.select("call", F.explode("needs").alias("needed")).distinct()
    )
    dangling = lookup_join(
        deps, unique_calls.select(F.col("call").alias("needed")), ["needed"], "anti"
    )
    dangling = dangling.select("call", F.lit(True).alias("dangling")).distinct()

    links = calls.join(results.hint("shuffle_hash"), "call", "full").join(
        dangling, "call", "left"
    )
    links = links.join(topological_order(unique_calls, deps), "call", "left")
    problems = _flags(
        orphan_result=F.col("slot").isNull(),
        missing_result=F.col("answered_again").isNull(),
        duplicate_call=F.col("reused"),
        duplicate_result=F.col("answered_again") & ~F.col("reused"),
        unknown_reference=F.col("dangling"),
        circular_reference=F.col("circular"),
    )
    anchor = F.when(~F.col("reused"), F.coalesce("anchor", "slot"))
    return links.select(
        "call", anchor.alias("anchor"), "depth", problems.alias("link_problems")
    )


def _assign_overflow_parts(
    message_keys: DataFrame, messages_per_part: int
) -> DataFrame:
    """Assign a `part` number to each message that overflows its chat's first part."""
    message_keys = materialize(message_keys.distinct())
    numbered = with_running_total(
        message_keys, "number", F.lit(1), [F.col("order")], ["chat"]
    )
    part = F.floor((F.col("number") - 1) / messages_per_part).cast("int").alias("part")
    return numbered.select("chat", "order", part).filter(F.col("part") > 0)
