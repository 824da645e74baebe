"""Naive pure-Python reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise

from kerbside.llm.edit_search import EditCosts


def digest(*texts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return sha256("".join(texts).encode()).hexdigest()


def nulls_first(value: object) -> tuple:
    """Return a sort key that orders nulls before all other values."""
    return (False,) if value is None else (True, value)


def hash_row(*values: object) -> str:
    """Hash a row's length-prefixed values, encoding nulls as `-`."""
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof: its left and right sibling hashes at every level."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf, proof in enumerate(proofs):
            positions[leaf], offset = divmod(positions[leaf], fan_out)
            proof.append(
                (
                    "".join(groups[positions[leaf]][:offset]),
                    "".join(groups[positions[leaf]][offset + 1 :]),
                )
            )
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs


def reference_manifest(rows: Sequence[tuple], fan_out: int = 3) -> list[tuple]:
    """Return (doc_id, source, leaf, subroot, root, proof) for each (doc_id, text, lang, source, n_chars) row."""
    leaves_by_source = {
        source: [] for source in sorted({row[3] for row in rows}, key=nulls_first)
    }
    for doc_id, text, lang, source, n_chars in rows:
        leaves_by_source[source].append(
            (nulls_first(doc_id), hash_row(doc_id, source, lang, n_chars, text), doc_id)
        )
    trees = [
        build_merkle_tree([leaf for _, leaf, _ in sorted(leaves)], fan_out)
        for leaves in leaves_by_source.values()
    ]
    root, subroot_proofs = (
        build_merkle_tree([subroot for subroot, _ in trees], fan_out)
        if trees
        else (None, [])
    )
    return [
        (doc_id, source, leaf, subroot, root, (*proof, *subroot_proof))
        for (source, leaves), (subroot, proofs), subroot_proof in zip(
            leaves_by_source.items(), trees, subroot_proofs
        )
        for (_, leaf, doc_id), proof in zip(sorted(leaves), proofs)
    ]


def reference_repair(
    rows: Sequence[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[str]]:
    """Return the report and the repaired lines for one conversation's (turn, role, text) rows.

    Uses dynamic programming over the rows, keeping the minimum-cost edit script for each last emitted role.
    """
    rows = [
        (turn, *[" " if value is None else value for value in rest])
        for turn, *rest in rows
    ]
    rows.sort(key=lambda row: (nulls_first(row[0]), row[1:]))
    faults, best_scripts = [], {"": (0, "", [])}

    def extend_scripts(
        scripts: dict, op_code: str, cost: int, roles: Sequence[str], text: str
    ) -> list[tuple]:
        return [
            (role[0], (total_cost + cost, audit + op_code, [*lines, f"{role}:{text}"]))
            for last_role, (total_cost, audit, lines) in scripts.items()
            for role in roles
            if role and last_role + role[0] in ("s", "u", "su", "ua", "au")
        ]

    def select_best_per_role(candidates: list[tuple]) -> dict:
        return dict(
            sorted(candidates, key=lambda candidate: candidate[1][:2], reverse=True)
        )

    def with_inserts(scripts: dict) -> list[dict]:
        one_insert = select_best_per_role(
            extend_scripts(scripts, "I", costs.insert, ["user", "assistant"], "")
        )
        return [
            scripts,
            one_insert,
            select_best_per_role(
                extend_scripts(one_insert, "I", costs.insert, ["user", "assistant"], "")
            ),
        ]

    for index, (_, role, text) in enumerate(rows):
        last_char = re.sub("[ \t-\r]", "", text)[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        fault_flags = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        fault = next((name for name, detected in fault_flags.items() if detected), None)
        faults.append(fault)
        penalty, candidates = costs.truncated * (fault == "truncated"), []
        for scripts in with_inserts(best_scripts):
            for last_role, (total_cost, audit, lines) in scripts.items():
                candidates.append(
                    (last_role, (total_cost + costs.delete, audit + "D", lines))
                )
            if fault not in ("blank", "duplicate"):
                candidates += extend_scripts(scripts, "K", penalty, [role], text)
                candidates += extend_scripts(
                    scripts, "R", costs.rerole + penalty, ["user", "assistant"], text
                )
        best_scripts = select_best_per_role(candidates)

    cost, audit, lines = min(
        by_role[last_role]
        for by_role in with_inserts(best_scripts)
        for last_role in ("", "a")
        if last_role in by_role
    )
    turns = {turn for turn, _, _ in rows} - {None}
    missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        missing_turns,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        digest("\n".join(lines)),
    ), lines
