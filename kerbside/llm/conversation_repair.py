"""Detect faults in chat transcripts and repair their structure with minimum-cost edits.

Input rows have `conv_id`, `turn`, `role` and `text`. Each row gets the first fault that applies: blank,
duplicate (same role and text as an earlier row), or truncated (does not end in `.`, `!` or `?`).
Spark detects the faults and applies the edits. The search in `kerbside.llm.edit_search` receives only
an outline, which encodes each row as one character.

Long conversations are split into parts that are searched in parallel for every possible pair of entry
and exit roles. Only the resulting transition costs are combined, in blocks of bounded size, to choose
the roles at the part boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    replace,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.llm.batches import map_rows, apply_text_udf
from kerbside.llm.edit_search import (
    END,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    Transition,
    chain_transitions,
    cheapest_edits,
    find_transitions,
    merge_transitions,
)
from kerbside.llm.ranks import with_rank
from kerbside.operators.columns import union_by_name
from kerbside.operators.series import OrderedSeries
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_ROLES = {"u": "user", "a": "assistant"}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PART = ["chat", "part"]
_BLOCK = ["chat", "block"]
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"entry": pa.string(), "exit": pa.string(), "cost": pa.int64()})
)
_PLAN_TYPE = pa.struct(
    {
        "audit": pa.string(),
        "cost": pa.int64(),
        "written": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()})),
    }
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: `short` has one row per conversation, and `long`, if set, one per part."""

    short: DataFrame
    long: DataFrame | None

    def messages(self) -> DataFrame:
        """Return the repaired `conv_id`, `turn`, `role` and `text`, with `part` and `place` as sort keys.

        Inserted messages have a null turn and empty text.
        """
        exploded = posexplode("messages").alias("place", "message")
        messages_df = self._parts().select("chat.conv_id", "part", exploded)
        return messages_df.select("conv_id", "part", "place", "message.*")

    def edited_rows(self) -> DataFrame:
        """Return the original `conv_id`, `turn`, `role` and `text` of rows whose `edit` is delete or rerole.

        Use this audit log to review or undo a repair. `fault` is null if the row's only problem
        was an out-of-sequence role.
        """

        def annotate_edit(row: Column, edit_code: Column) -> Column:
            edit = when(edit_code == "D", "delete").when(edit_code == "R", "rerole")
            unusable_reason = when(
                _last_non_space_char(row["text"]) == "", "blank"
            ).otherwise("duplicate")
            mark = row["mark"]
            fault = when(mark == UNUSABLE, unusable_reason).when(
                mark != lower(mark), "truncated"
            )
            return (
                row.dropFields("rank", "mark")
                .withField("edit", edit)
                .withField("fault", fault)
            )

        edit_codes = split(replace("audit", lit("I")), "")
        rows_df = self._parts().select(
            "chat.conv_id", inline(zip_with("rows", edit_codes, annotate_edit))
        )
        return rows_df.where(isnotnull("edit"))

    def report(self) -> DataFrame:
        """Return one row per `conv_id` with the `COUNTS`, the edit codes as `audit`, and `repaired_sha256`.

        `gaps` counts missing turn numbers between the first and last turn, and `illegal` counts invalid
        pairs of adjacent roles. The hash covers the repaired `role:text` lines. It must be computed
        sequentially, so all parts of a long conversation are streamed through a single task.
        """
        lines = transform(
            "messages", lambda message: concat_ws(":", message["role"], message["text"])
        )
        transcript = array_join(lines, "\n")
        report_cols = ["chat.conv_id", *COUNTS, "audit"]
        report_df = self.short.select(
            *report_cols, sha2(transcript, 256).alias("repaired_sha256")
        )
        if self.long is None:
            return report_df
        parts = self.long.select(
            *report_cols, "part", transcript.cast("binary").alias("transcript")
        )
        sorted_df = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        return report_df.unionByName(
            map_rows(sorted_df, _aggregate_parts, report_df.schema.simpleString())
        )

    def _parts(self) -> DataFrame:
        return union_by_name(
            parts for parts in (self.short, self.long) if parts is not None
        )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    whole_rows: int = 128,
    rows_per_part: int = 12,
    parts_per_block: int = 1024,
) -> RepairResult:
    """Repair each conversation with minimum-cost edits, breaking ties lexicographically by edit code.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as a
    single space, so a null text is blank. Repeated rows count as duplicates. Rows with a null `conv_id`
    form one conversation. A repair may delete every message, and empty input gives empty results.
    Texts are compared in full regardless of length, and extra columns are ignored regardless of name.

    Conversations longer than `whole_rows` are split into parts of `rows_per_part` rows, which does not
    affect the result. Parts are kept short because each is searched about a dozen times, in time
    quadratic in its length. No task holds the costs of more than `parts_per_block` parts at once.
    """
    if rows_per_part < 1 or parts_per_block < 2:
        raise ValueError("a part needs at least one row, and a block two parts")
    space = lit(" ")
    df = turns_df.select(
        # Wrap the ID in a struct to get a null-safe join key.
        struct("conv_id").alias("chat"),
        col("turn").cast("bigint"),
        *[coalesce(name, space).alias(name) for name in ("role", "text")],
    )
    long_lookup = SkewAwareLookup(
        materialize(df.groupBy("chat").count().where(col("count") > whole_rows)),
        ["chat"],
    )
    if long_lookup.size_in_bytes == 0:
        return RepairResult(_repair_parts(_group_conversations(df), costs), None)
    short_df = _group_conversations(long_lookup.join(df, "left_anti"))
    long_df = _split_conversations(
        long_lookup.join(df), costs, rows_per_part, parts_per_block
    )
    return RepairResult(_repair_parts(short_df, costs), _repair_parts(long_df, costs))


def _group_conversations(df: DataFrame) -> DataFrame:
    """Group each conversation into a single part using one shuffle."""
    rank = (
        row_number().over(Window.partitionBy("chat").orderBy("turn", "role", "text"))
        - 1
    )
    ranked_df = df.withColumns({"rank": rank, "part": lit(0).cast("bigint")})
    ranked_df = ranked_df.withColumn(
        "first_rank", F.min("rank").over(Window.partitionBy("chat", "role", "text"))
    )
    parts = _profile_parts(OrderedSeries(ranked_df, ["chat"], ["rank"]))
    return parts.withColumns({"entry": lit(START), "exit": lit(END)})


def _split_conversations(
    df: DataFrame, costs: EditCosts, rows_per_part: int, parts_per_block: int
) -> DataFrame:
    """Split conversations of `count` rows into parts and assign each part its entry and exit roles."""
    ranked_df = with_rank(df, "chat", ["turn", "role", "text"])
    ranked_df = materialize(
        ranked_df.withColumns(
            {"part": floor(col("rank") / rows_per_part), "digest": sha2("text", 256)}
        )
    )
    dedup_keys = ["chat", "role", "digest"]
    first_ranks_df = materialize(
        ranked_df.groupBy(*dedup_keys).agg(F.min("rank").alias("first_rank"))
    )
    series = OrderedSeries(
        SkewAwareLookup(first_ranks_df, dedup_keys).join(ranked_df),
        ["chat"],
        ["rank"],
        ["part"],
    )
    parts = materialize(
        _profile_parts(series, F.max(col("rank") + 1 == col("count")).alias("is_last"))
    )

    def search(outlines: pa.Array, *boundary_flags: pa.Array) -> pa.Array:
        cases = zip(
            outlines.to_pylist(), *[flags.to_pylist() for flags in boundary_flags]
        )
        return pa.array(
            [find_transitions(outline, costs, *flags) for outline, *flags in cases],
            _TRANSITIONS_TYPE,
        )

    transitions_type = from_arrow_type(_TRANSITIONS_TYPE).simpleString()
    transitions = apply_text_udf(
        search, transitions_type, col("outline"), col("part") == 0, col("is_last")
    )
    # Materialize the costs so the searches run before the shuffle, distributed across all tasks.
    transitions_df = materialize(parts.select(*_PART, transitions.alias("ways")))
    return parts.join(_resolve_boundary_roles(transitions_df, parts_per_block), _PART)


def _resolve_boundary_roles(parts: DataFrame, parts_per_block: int) -> DataFrame:
    """Choose each part's `entry` and `exit` roles from its candidate transitions in `ways`.

    Each block is merged into a single part, recursively, until one block per conversation remains.
    As the recursion unwinds, the boundary roles of each block determine those of its parts.
    """

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartition(*_BLOCK).sortWithinPartitions(*_PART)

    df = parts.withColumn("block", floor(col("part") / parts_per_block))
    if df.where(col("block") > 0).isEmpty():
        df = df.withColumns({"entry": lit(START), "exit": lit(END)})
    else:
        blocks_df = materialize(
            map_rows(partition_by_block(df), _merge_blocks, parts.schema.simpleString())
        )
        df = df.join(
            _resolve_boundary_roles(blocks_df, parts_per_block).withColumnRenamed(
                "part", "block"
            ),
            _BLOCK,
        )
    schema = f"chat {parts.schema['chat'].dataType.simpleString()}, part bigint, entry string, exit string"
    return map_rows(partition_by_block(df), _choose_boundary_roles, schema)


def _profile_parts(series: OrderedSeries, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per part, with its `rows`, `outline` and fault counts."""
    df = series.with_previous(previous_turn="turn", previous_role="role").to_table()
    last_char = _last_non_space_char(col("text"))
    fault_checks = {
        "blank": last_char == "",
        "duplicate": col("rank") > col("first_rank"),
        "truncated": ~last_char.isin(*".!?"),
    }
    df = df.withColumn(
        "fault",
        coalesce(*[when(condition, name) for name, condition in fault_checks.items()]),
    )
    fault = col("fault")
    role_initial = substring("role", 1, 1)
    role = when(role_initial.isin("s", *_ROLES), role_initial).otherwise(OTHER_ROLE)
    mark = (
        when(fault.isNull(), role)
        .when(fault == "truncated", upper(role))
        .otherwise(UNUSABLE)
    )
    role_pair = concat(substring("previous_role", 1, 1), role_initial)
    parts = (
        df.withColumn("mark", mark)
        .groupBy(*_PART)
        .agg(
            sort_array(
                collect_list(struct("rank", "mark", "turn", "role", "text"))
            ).alias("rows"),
            try_sum(greatest(try_subtract("turn", "previous_turn") - 1, lit(0))).alias(
                "gaps"
            ),
            *[count_if(fault == name).alias(name) for name in fault_checks],
            count_if(~role_pair.isin(*_VALID_ROLE_PAIRS)).alias("illegal"),
            *extra_aggs,
        )
    )
    return parts.withColumn("outline", array_join("rows.mark", ""))


def _last_non_space_char(text: Column) -> Column:
    return right(rtrim(text, lit(_WHITE_SPACE)), lit(1))


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each part and return its counts, original `rows`, `audit` and repaired `messages`."""

    def build_message(planned_message: Column) -> Column:
        row = get("rows", planned_message["row"])
        role = coalesce(planned_message["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(row["turn"].alias("turn"), role.alias("role"), text.alias("text"))

    plan_type = from_arrow_type(_PLAN_TYPE).simpleString()
    plan = apply_text_udf(
        partial(_plan_repairs, costs),
        plan_type,
        *map(col, ("outline", "entry", "exit")),
    )
    planned_df = parts.withColumn("plan", plan).withColumn("cost", col("plan.cost"))
    messages = transform("plan.written", build_message).alias("messages")
    return planned_df.select(*_PART, *COUNTS, "rows", "plan.audit", messages)


def _plan_repairs(costs: EditCosts, *cases: pa.Array) -> pa.Array:
    """Plan the edits for each (outline, entry, exit), with each output message's source row and new role."""
    plans = []
    for outline, entry, exit in zip(*[values.to_pylist() for values in cases]):
        edits = cheapest_edits(outline, costs, entry, exit)
        planned_messages = [
            (
                None if edit_code == "I" else rows_done - 1,
                None if edit_code == "K" else _ROLES[role],
            )
            for edit_code, _, rows_done, role in edits
            if edit_code != "D"
        ]
        plans.append(
            (
                "".join(edit.initial for edit in edits),
                sum(edit.cost for edit in edits),
                planned_messages,
            )
        )
    return pa.array(plans, _PLAN_TYPE)


def _parse_transitions(parts: Iterable[dict]) -> list[list[Transition]]:
    return [[Transition(**transition) for transition in part["ways"]] for part in parts]


def _merge_blocks(parts: Iterator[dict]) -> Iterator[dict]:
    for (chat, block), block_parts in groupby(parts, itemgetter(*_BLOCK)):
        yield {
            "chat": chat,
            "part": block,
            "ways": merge_transitions(_parse_transitions(block_parts)),
        }


def _choose_boundary_roles(parts: Iterator[dict]) -> Iterator[dict]:
    for (chat, _, *boundary_roles), group in groupby(
        parts, itemgetter(*_BLOCK, "entry", "exit")
    ):
        block_parts = list(group)
        for part, transition in zip(
            block_parts,
            chain_transitions(_parse_transitions(block_parts), *boundary_roles),
        ):
            yield {
                "chat": chat,
                "part": part["part"],
                "entry": transition.entry,
                "exit": transition.exit,
            }


def _aggregate_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, audits, digest, separator = dict.fromkeys(COUNTS, 0), [], sha256(), b""
        for part in conv_parts:
            counts = {name: total + (part[name] or 0) for name, total in counts.items()}
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        yield {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
