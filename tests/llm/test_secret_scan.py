"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import random
import re

from lakeload.llm.secret_scan import HIGH_CONFIDENCE_KINDS, find_secrets, mask_secrets
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import to_multiset, physical_plan

# Fake credentials for testing only.
ACCESS_KEY = "AKIA" + "Q7W2E9R4T1Y8U3K6"
HEX_KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
OWN_TOKEN = "zK3vQ9mB2xT7cW5nR8dL4h"
COPIED_TOKEN = "pJ6sF1gY4uE8aN3kZ7tV2w"

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_high_confidence_secrets(text):
    rules = [
        (SECRET_ASSIGNMENT_PATTERN, re.I | re.A, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 0, 16),
        ("[0-9a-f]+", 0, 0, 32),
    ]
    matches = [
        (match.start(), rule_idx, match.end())
        for rule_idx, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return [
        (HIGH_CONFIDENCE_KINDS[rule_idx], start, end)
        for start, rule_idx, end in sorted(matches)
    ]


def make_documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def test_secret_positions_match_python_regex(spark):
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        *'==: "',
        "short",
        "longenough",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:15], HEX_KEY, HEX_KEY[:31], "𝔸é", "\n"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(200)
    ]
    texts += [
        None,
        "",
        "token=secret: longenough",
        f"{HEX_KEY} é " * 3000 + prose(1, 50_000),
    ]
    rows = [(i % 150 or None, text, None) for i, text in enumerate(texts)] * 2
    scanned_df = find_secrets(
        with_clashing_columns(
            make_documents_with_source(spark, rows), "secrets", "row", "owner"
        )
    )
    actual = [
        (
            row.doc_id,
            [
                (s.kind, s.start, s.end)
                for s in row.secrets
                if s.kind in HIGH_CONFIDENCE_KINDS
            ],
        )
        for row in scanned_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_high_confidence_secrets(text)) for doc_id, text, _ in rows
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(scanned_df))


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [
        (doc_id, f"{COPIED_TOKEN} {ACCESS_KEY}", f"owner{doc_id % 3}")
        for doc_id in range(6)
    ]
    rows += [(doc_id, f"see {OWN_TOKEN}", "alone") for doc_id in range(10, 30)]
    rows += [
        (40, HEX_KEY, "one"),
        (41, HEX_KEY, None),
        (42, "password=your_password", "one"),
    ]
    rows += [(43, "db://admin:h7Gk29xQ@host", "one")]
    rows += [(44, "src/main/Http2ClientFactoryTest", "one")]
    secrets_by_doc = {
        row.doc_id: [
            (s.kind, s.verdict, s.n_repositories, s.n_owners) for s in row.secrets
        ]
        for row in find_secrets(make_documents_with_source(spark, rows * 2)).collect()
    }
    assert secrets_by_doc[0] == [("access", "example", 6, 3)]
    assert secrets_by_doc[10] == [("opaque", "live", 20, 1)]
    assert secrets_by_doc[40] == [("hex", "shared", 2, 2)]
    assert secrets_by_doc[42] == [("assign", "placeholder", 1, 1)]
    assert secrets_by_doc[43] == [("url", "live", 1, 1)]
    assert secrets_by_doc[44] == []


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'𝔸 token = "{HEX_KEY}" and {ACCESS_KEY}',
        f"{OWN_TOKEN} first",
        "clean",
        "",
        None,
    ]
    docs_df = make_documents_with_source(
        spark, [(doc_id, text, "one") for doc_id, text in enumerate(texts)]
    )
    docs_df = with_clashing_columns(docs_df, "secrets").selectExpr(
        "*", "-1L AS n_chars"
    )
    masked_df = mask_secrets(docs_df, mask="#", length_column="n_chars")
    assert masked_df.dtypes == docs_df.dtypes
    assert to_multiset(masked_df.select("text", "n_chars")) == to_multiset(
        [('𝔸 #" and #', 10), ("# first", 7), ("clean", -1), ("", -1), (None, -1)]
    )


def test_handles_empty_input(spark):
    assert find_secrets(make_documents_with_source(spark, [])).collect() == []
