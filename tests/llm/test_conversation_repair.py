"""Test that repairs match the minimum-cost edit script. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from studyloom.llm import conversation_repair
from studyloom.llm import edit_search as E
from studyloom.llm.conversation_repair import repair_conversations, build_repair_report
from studyloom.llm.edit_search import EditCosts, cheapest_script
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"

# With the default costs, deleting is always cheaper than inserting.
COST_CONFIGS = [
    EditCosts(),
    EditCosts(rerole=3, delete=4, insert=1, truncated=1),
    EditCosts(1, 1, 1, 0),
]


def choices(role, fault, costs):
    """Yield (edit, cost, resulting role) for each edit allowed on a row."""
    yield "D", costs.delete, None
    if fault not in (E.BLANK, E.DUPLICATE):
        penalty = costs.truncated * (fault == E.TRUNCATED)
        yield "K", penalty, role
        yield from (
            ("R", costs.rerole + penalty, new_role)
            for new_role in ("user", "assistant")
        )


def brute_force_edit_script(role_initials, faults, costs):
    inserts = [
        ("I" * len(r), costs.insert * len(r), r) for r in ("", "u", "a", "ua", "au")
    ]
    steps = [inserts]
    for initial, fault in zip(role_initials, faults, strict=True):
        edits = choices(initial, fault, costs)
        steps += [
            [(edit, cost, (role or "")[:1]) for edit, cost, role in edits],
            inserts,
        ]
    scripts = (list(zip(*script, strict=True)) for script in product(*steps))
    return min(
        (sum(edit_costs), "".join(edits))
        for edits, edit_costs, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def reference_report(rows, costs=EditCosts()):
    """Compute the expected report for (turn, role, text) rows by dynamic programming on the last role."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns = {row[1] for row in rows} - {None}
    messages = [row[2:] for row in rows]
    faults, best_by_role = [], {"^": (0, "", ())}

    def extend_scripts(edits, text, unchanged=()):
        candidates = [(script, last_role) for last_role, script in unchanged]
        for (last_role, (cost, audit, lines)), (edit, edit_cost, role) in product(
            best_by_role.items(), edits
        ):
            if role is None:
                candidates.append(((cost + edit_cost, audit + edit, lines), last_role))
            elif last_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                candidates.append(
                    (
                        (cost + edit_cost, audit + edit, (*lines, f"{role}:{text}")),
                        role[0],
                    )
                )
        return {
            last_role: script for script, last_role in sorted(candidates, reverse=True)
        }

    inserts = [("I", costs.insert, "user"), ("I", costs.insert, "assistant")]
    for n in range(len(messages) + 1):
        for _ in range(2):
            best_by_role = extend_scripts(inserts, "", best_by_role.items())
        for role, text in messages[n : n + 1]:
            last_char = text.rstrip(WHITESPACE)[-1:]
            fault_flags = (
                not last_char,
                messages[n] in messages[:n],
                last_char not in ".!?",
            )
            faults.append(
                (E.BLANK, E.DUPLICATE, E.TRUNCATED, E.SOUND)[
                    (*fault_flags, True).index(True)
                ]
            )
            best_by_role = extend_scripts(list(choices(role, faults[-1], costs)), text)
    cost, audit, lines = min(best_by_role["^"], best_by_role["a"])
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, (E.BLANK, E.DUPLICATE, E.TRUNCATED)),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_conversation(seed, n_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
    ]

    def sample_text(n):
        edge_cases = [
            None,
            "",
            " \t\r\n",
            "Again.",
            "\xa0",
            f"cut off {n}",
            f"Né {n}? \x0b\n",
        ]
        return rng.choice(edge_cases + [f"Line {n}."] * 14)

    turns = rng.choices([None, *range(-2, n_rows + 3)], k=n_rows)
    return [(turn, rng.choice(roles), sample_text(n)) for n, turn in enumerate(turns)]


def assert_repaired(spark, conversations, costs=EditCosts(), **options):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    rows = with_conflicting_columns(
        table(spark, [*rows, (None, 0, "user", "Nobody's.")], TURNS_SCHEMA)
    )
    report = build_repair_report(
        repair_conversations(rows.repartition(3), costs, **options)
    ).collect()
    expected = [
        (conv_id, *reference_report(turns, costs))
        for conv_id, turns in conversations.items()
    ]
    assert sorted(map(tuple, report)) == sorted(expected)


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_cheapest_script_matches_brute_force(costs):
    rng = random.Random(1)
    for n_rows in [0, 1, 1, 2, 2, 2, 3, 3, 3] * 4:
        role_initials, faults = (
            "".join(rng.choices(s, k=n_rows)) for s in ("suuaax", "----bdt")
        )
        script = cheapest_script(role_initials, faults, costs)
        assert (script.cost, script.audit) == brute_force_edit_script(
            role_initials, faults, costs
        )


def test_pruning_failed_states_keeps_long_malformed_conversation_tractable():
    script = cheapest_script("u" * 601, E.SOUND * 601, EditCosts())
    assert (script.cost, script.audit) == (302, "D" + "KR" * 300)


def test_returns_repaired_turns_with_edit_script(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "Hi."),
    ]
    messages += [
        ("user", " "),
        ("assistant", "Let me"),
        ("tool", "Why?"),
        ("assistant", "Because."),
    ]
    turns_df = table(
        spark, [(7, 2 * n, *row) for n, row in enumerate(messages)], TURNS_SCHEMA
    )
    (row,) = repair_conversations(turns_df).collect()
    assert row[:-1] == (7, 0, 1, 7, 1, 1, 1, 5, 8, "KKRDDDRK")
    assert row.turns == [
        *messages[:2],
        ("assistant", "Hello!"),
        ("user", "Why?"),
        messages[-1],
    ]
    (row,) = repair_conversations(
        turns_df.where("turn = 14"), EditCosts(delete=9)
    ).collect()
    assert (row.audit, row.turns) == ("IK", [("user", ""), messages[-1]])


@pytest.mark.parametrize("costs", COST_CONFIGS)
def test_edge_case_repairs_match_reference(spark, costs):
    conversations = {n: generate_conversation(n, 1 + n % 12) for n in range(200)}
    conversations[-1] = [(None, None, None)] * 2
    conversations[-2] = [
        (0, "user", "Long " * 200_000 + "?"),
        (1, "assistant", "Yes."),
    ] * 2
    assert_repaired(spark, conversations, costs)


@pytest.mark.parametrize(
    ("costs", "segment_rows"), list(zip(COST_CONFIGS, (3, 4, 5), strict=True))
)
def test_segmentation_does_not_change_edits(spark, costs, segment_rows):
    conversations = {n: generate_conversation(n, 1 + n % 40) for n in range(120)}
    conversations[-1] = [(n, "user", "") for n in range(20)] + [(20, "system", "Late.")]
    assert_repaired(spark, conversations, costs, segment_rows=segment_rows)


def test_splits_skewed_conversation_with_many_duplicate_rows(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "_COPIES_AT_ONCE", 7)
    conversations = {n: generate_conversation(n, 2 + n % 5) for n in range(30)}
    conversations[-1] = (
        generate_conversation(99, 150) + [(40, "user", "Once more.")] * 80
    )
    assert_repaired(spark, conversations, segment_rows=16)


def test_short_conversations_are_shuffled_once(spark, sample_dir):
    repairs_df = repair_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert len(re.findall(r"\) Exchange", get_physical_plan(repairs_df))) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(
            repair_conversations(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
