"""Test strong patterns against Python's `re`, linking of weak matches, and redaction.

Every credential, account and host in this file is fake.
"""

import hashlib
import random
import re

import pytest

from studyloom.llm.queries import secret_findings
from studyloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_physical_plan

ACCESS_ID = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_TOKEN = "Zx9/MadeUp0Qw7+NotReal4Kp2Lm8Vb"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_strong_spans(text):
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def test_strong_findings_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"  ==::'\"\n😀éK",
        "token",
        "API_key",
        "Secret",
        "abc",
        "0123456789ab",
        "AKIA",
        "MADEUP00",
    ]
    texts = {
        n: "".join(rng.choices(fragments, [1] * 12 + [3] * 7, k=150))
        for n in range(300)
    }
    texts |= {
        300: "token: token: abcdefg",
        301: f"{generate_text(1, 100_000)} {'f' * 50_000} {ACCESS_ID}",
    }
    create_documents_df(spark, texts, odd=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = secret_findings(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == [*texts, *EDGE_CASE_TEXTS]
    for row in rows:
        spans = find_strong_spans((texts | EDGE_CASE_TEXTS)[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in STRONG_PATTERNS
        ] == spans
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind in STRONG_PATTERNS
        ]
    assert all(sum(row[column] for row in rows) > 20 for column in (1, 2, 3))


def test_assignment_span_starts_at_key(spark, tmp_path):
    texts = {1: f'é token = "{"ab12" * 6}"', 2: f"{'0' * 23}apikey=madeup secret=short"}
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = secret_findings(spark, str(tmp_path)).select("doc_id", "spans")
    assert dict(findings_df.collect()) == {
        1: "assign:2:35,hex:11:35",
        2: "hex:0:24,assign:23:36",
    }


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    expected = {
        f"see {HIGH_ENTROPY_TOKEN} here": [],
        "user = alice at https://db.invalid/x": [],
        f"pwd=hunter9 {HIGH_ENTROPY_TOKEN}": [],
        f"{ACCESS_ID}\n{HIGH_ENTROPY_TOKEN}": [
            ("access", ["opaque"]),
            ("opaque", ["access"]),
        ],
        f"{ACCESS_ID}\n \n{HIGH_ENTROPY_TOKEN}": [("access", [])],
        f"{ACCESS_ID}\n[other profile]\n{HIGH_ENTROPY_TOKEN}": [("access", [])],
        f"{HIGH_ENTROPY_TOKEN}{' ' * 200}{ACCESS_ID}": [
            ("opaque", ["access"]),
            ("access", ["opaque"]),
        ],
        f"{HIGH_ENTROPY_TOKEN}{' ' * 201}{ACCESS_ID}": [("access", [])],
        "postgres://bob:made-up@db.invalid": [
            ("endpoint", ["userinfo"]),
            ("userinfo", ["endpoint"]),
        ],
        "DB_USER=alice DB_PASS=hunter9 host: db.invalid": [
            ("account", ["passcode"]),
            ("passcode", ["account", "endpoint"]),
            ("endpoint", ["passcode"]),
        ],
    }
    actual = {text: [] for text in expected}
    for row in (
        find_secrets(create_documents_df(spark, dict(enumerate(expected))))
        .sort("start")
        .collect()
    ):
        actual[list(expected)[row.doc_id]].append((row.kind, row.linked_to))
    assert actual == expected


@pytest.mark.parametrize("reach", [1, 30, 200])
def test_linking_matches_all_pairs_comparison(spark, reach):
    samples_by_kind = {
        "assign": (True, "token=", "made-up"),
        "access": (False, "", ACCESS_ID),
        "account": (False, "user=", "alice"),
        "passcode": (True, "pwd=", "hunter9"),
        "opaque": (True, "", HIGH_ENTROPY_TOKEN),
        "endpoint": (False, "", "https://db.invalid/" + "x." * 60),
    }
    rng = random.Random(reach)
    texts = dict.fromkeys(range(80), "")
    candidates = []
    for doc_id in texts:
        for kind in rng.choices(list(samples_by_kind), k=doc_id % 10):
            (is_secret, key, value), scope = samples_by_kind[kind], texts[doc_id].count(
                "\n\n"
            )
            start = len(texts[doc_id]) + len(key)
            candidates.append(
                ((doc_id, scope), kind, is_secret, start, start + len(value))
            )
            separators = [
                "\n\n",
                " ",
                " " * reach,
                " " * (reach + 1),
                " é" * rng.randrange(60) + " ",
            ]
            texts[doc_id] += key + value + rng.choice(separators)
    expected = []
    for scope_key, kind, is_secret, start, end in candidates:
        neighbors = (
            c
            for c in candidates
            if c[0] == scope_key and max(c[3] - end, start - c[4]) <= reach
        )
        linked_kinds = sorted({c[1] for c in neighbors if c[2] != is_secret})
        if linked_kinds or kind in STRONG_PATTERNS:
            expected.append((scope_key[0], start, end, kind, linked_kinds))
    findings_df = find_secrets(create_documents_df(spark, texts), reach)
    assert (
        sorted(
            findings_df.select("doc_id", "start", "end", "kind", "linked_to").collect()
        )
        == expected
    )
    assert len(candidates) / 3 < len(expected) < len(candidates)


def test_redacts_overlapping_findings_and_preserves_other_text(spark):
    texts = {
        1: f'\ufeff😀 token = "{"ab12" * 10}" é {ACCESS_ID}\ufeff!',
        2: ACCESS_ID,
        3: f"é {ACCESS_ID} " * 20_000,
        4: "nothing to hide",
    }
    docs_df = create_documents_df(spark, texts, odd=True).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted_df.collect()} == {
        1: ('\ufeff😀 token = "#" é #\ufeff!', 20),
        2: ("#", 1),
        3: ("é # " * 20_000, 80_000),
        4: ("nothing to hide", -1),
        **{
            doc_id: (text, -1)
            for doc_id, text in (EDGE_CASE_TEXTS | {901: None}).items()
        },
    }


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(create_documents_df(spark, {})).count() == 0
