"""Test conversation repair against brute-force and reference implementations. All chat turns are synthetic."""

import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbside.llm.conversation_repair import repair_conversations
from kerbside.llm.edit_search import (
    EditCosts,
    chain_transitions,
    cheapest_edits,
    find_transitions,
    merge_transitions,
)
from kerbside.llm.tables import SCHEMAS
from tests.builders import table
from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain import reference_repair

CHEAP_INSERTS = EditCosts(delete=3, insert=1, rerole=2, truncated=1)
COSTS_STRATEGY = st.sampled_from([EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0)])


def brute_force_repair(outline, costs):
    insert_options = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    choices = [insert_options]
    for symbol in outline:
        penalty = costs.truncated * symbol.isupper()
        keep_options = [
            (penalty, "K", symbol.lower()),
            *[(penalty + costs.rerole, "R", role) for role in "ua"],
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_options if symbol != "-" else [])],
            insert_options,
        ]
    scripts = (zip(*script) for script in product(*choices))
    return min(
        (sum(op_costs), "".join(op_codes))
        for op_costs, op_codes, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def summarize_edits(edits):
    return sum(edit.cost for edit in edits), "".join(edit.initial for edit in edits)


def generate_turns(seed, conv_id, num_turns):
    rng = Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "unknown", "tool", "User", "", None]
    templates = [
        "Fine {}.",
        "Why {}?\n",
        "So {}!",
        "Ça va {}. ",
        "cut {}",
        "No.",
        " \t",
        "",
        None,
    ]
    turns = [rng.choice([n, n, n, n + 2, None]) for n in range(num_turns)]
    samples = [
        (turn, rng.choice(templates), rng.randrange(num_turns)) for turn in turns
    ]
    return [
        (conv_id, turn, rng.choice(roles), template and template.format(n))
        for turn, template, n in samples
    ]


def assert_repaired(spark, rows, costs=EditCosts(), limits=()):
    turns_df = with_conflicting_columns(table(spark, SCHEMAS["conversations"], rows))
    turns_df = turns_df.withColumns(
        dict.fromkeys(["chat", "part", "rank", "cost", "audit", "rows"], lit(1))
    )
    repairs = repair_conversations(turns_df, costs, *limits)
    conv_ids = {row[0] for row in rows}
    expected = {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id], costs)
        for conv_id in conv_ids
    }
    reports = repairs.report().collect()
    assert len(reports) == len(expected)
    assert {row[0]: row[1:] for row in reports} == {
        conv_id: report for conv_id, (report, _) in expected.items()
    }
    actual_lines = defaultdict(list)
    for row in repairs.messages().orderBy("part", "place").collect():
        actual_lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert actual_lines == {
        conv_id: repaired for conv_id, (_, repaired) in expected.items() if repaired
    }


@pytest.mark.parametrize(
    ("outline", "expected"),
    [
        ("", (0, "")),
        ("suaua", (0, "KKKKK")),
        ("uu", (1, "KR")),
        ("uua", (2, "DKK")),
        ("su", (2, "RR")),
        ("s", (2, "D")),
        ("uA", (4, "DD")),
        ("u-ua", (4, "DDKK")),
    ],
)
def test_search_returns_expected_edits(outline, expected):
    assert summarize_edits(cheapest_edits(outline, EditCosts())) == expected


@settings(deadline=None, max_examples=60)
@given(st.text("suaxSUA-", max_size=3), COSTS_STRATEGY)
def test_search_matches_brute_force_cost_and_tie_break(outline, costs):
    assert summarize_edits(cheapest_edits(outline, costs)) == brute_force_repair(
        outline, costs
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ssuuaaxUA-", min_size=1, max_size=4), min_size=1, max_size=6),
    COSTS_STRATEGY,
)
def test_chunked_search_matches_full_search(parts, costs):
    transitions = [
        find_transitions(part, costs, n == 0, n == len(parts) - 1)
        for n, part in enumerate(parts)
    ]
    selected = zip(parts, chain_transitions(transitions))
    edits = [
        edit
        for part, transition in selected
        for edit in cheapest_edits(part, costs, transition.entry, transition.exit)
    ]
    assert summarize_edits(edits) == summarize_edits(
        cheapest_edits("".join(parts), costs)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ssuuaaxUA-", min_size=1, max_size=3), min_size=1, max_size=12),
    COSTS_STRATEGY,
)
def test_hierarchical_chaining_matches_flat_chaining(parts, costs):
    def chain_hierarchically(transitions):
        if len(transitions) == 1:
            return chain_transitions(transitions)
        blocks = [
            transitions[start : start + 2] for start in range(0, len(transitions), 2)
        ]
        selected = zip(
            blocks, chain_hierarchically([merge_transitions(block) for block in blocks])
        )
        return [
            transition
            for block, parent in selected
            for transition in chain_transitions(block, parent.entry, parent.exit)
        ]

    transitions = [
        find_transitions(part, costs, n == 0, n == len(parts) - 1)
        for n, part in enumerate(parts)
    ]
    assert chain_hierarchically(transitions) == chain_transitions(transitions)


@pytest.mark.parametrize(
    ("session", "costs", "limits"),
    [
        ("spark", EditCosts(), ()),
        ("cramped", EditCosts(), (4, 5)),
        ("spark", CHEAP_INSERTS, (3, 2, 8)),
    ],
)
def test_repairs_short_and_long_malformed_conversations(
    request, session, costs, limits
):
    rows = [row for n in range(60) for row in generate_turns(n, n, n % 12 + 1)]
    rows += generate_turns(60, 60, 400) + generate_turns(61, None, 130)
    assert_repaired(request.getfixturevalue(session), rows, costs, limits)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *[(1, 0, "user", "Hello.")] * 3,
        (1, 2**62, "assistant", "Long. " * 200_000),
        (2, None, None, None),
        (None, -3, "user", "Who?\xa0"),
        (None, None, "system", "Be brief.\x0b"),
    ]
    assert_repaired(spark, rows)
    assert_repaired(spark, [])


@pytest.mark.parametrize("whole_rows", [128, 2])
def test_edited_rows_lists_deletes_and_role_changes_with_faults(spark, whole_rows):
    # Synthetic chat turns.
    messages = [
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Yes."),
        ("assistant", None),
        ("user", "And th"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, "user", "Alone?")
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    assert sorted(
        map(
            tuple,
            repair_conversations(turns_df, whole_rows=whole_rows)
            .edited_rows()
            .collect(),
        )
    ) == [
        (1, 1, "user", "Hi.", "delete", "duplicate"),
        (1, 2, "user", "Yes.", "rerole", None),
        (1, 3, "assistant", " ", "delete", "blank"),
        (1, 4, "user", "And th", "delete", "truncated"),
        (2, 0, "user", "Alone?", "delete", None),
    ]


def test_inserted_messages_do_not_misalign_edited_rows(spark):
    # Synthetic chat turns.
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "user", ""), (1, 2, "assistant", "Bye.")]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    repairs = repair_conversations(turns_df, EditCosts(delete=9, insert=1, rerole=9))
    assert repairs.report().first().audit == "IKDIK"
    assert [tuple(row) for row in repairs.edited_rows().collect()] == [
        (1, 1, "user", "", "delete", "blank")
    ]
    assert repair_conversations(turns_df.limit(0)).edited_rows().isEmpty()
