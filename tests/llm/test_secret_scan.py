"""Secret scanning tests. Every credential in this file is fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from riskloom.llm.jobs import secret_spans, resolve_tokenizer_path
from riskloom.llm.secret_scan import find_secrets, redact
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_text_df,
    generate_text,
)
from tests.support import to_sorted_rows

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


def find_known_format_secrets(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        ((kind, m) for kind in matches_by_kind for m in matches_by_kind[kind]),
        key=lambda s: s[1].start(),
    )
    serialized_spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)
    return [len(matches) for matches in matches_by_kind.values()], serialized_spans


def find_random_strings(spark, ranks_path, values):
    rows = collect_sorted_by_id(
        find_secrets(
            make_documents_df(spark, [f"😀 see {v} here" for v in values]), ranks_path
        )
    )
    spans = ((row["text"], span) for row in rows for span in row["secrets"])
    return [text[s["start"] : s["end"]] for text, s in spans if s["kind"] == "random"]


def test_known_format_spans_use_code_point_offsets(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"é😀 \n:=\"'",
        "token",
        "API_Key",
        "paſsword",
        "toKen",
        "AKIA",
        "0123abcd",
    ]
    fragments += ["ABCDEFG", "0123456", "secret = ", "x" * 11]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    texts += ["AKIA" + "0" * size for size in (13, 14, 16)]
    texts += [f"{generate_text(0, 200_000)} passwd: 'not-a-real-one'"]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents"))
    for row, text in zip(
        collect_sorted_by_id(secret_spans(spark, str(tmp_path))), texts, strict=True
    ):
        expected_counts, expected_spans = find_known_format_secrets(text or "")
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == expected_counts
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row["spans"].split(",") if "random" not in s)
            == expected_spans
        )


def test_detects_random_strings_by_tokenization(spark, ranks):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=24 + n % 30)) for n in range(200)]
    keys += [base64.b64encode(rng.randbytes(size)).decode() for size in range(18, 118)]
    detected = find_random_strings(spark, ranks, keys)
    assert set(detected) <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_digests_and_identifiers_are_not_flagged_as_random(spark, ranks):
    digests = [
        hashlib.new(name, b"x").hexdigest()
        for name in ("md5", "sha1", "sha256", "sha512")
    ]
    non_secrets = [
        *digests,
        digests[1].upper(),
        f"objects/{digests[2]}/index",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.com")),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        *(
            "XMLHttpRequestUploadHandler",
            "MAX_CONCURRENT_ACTIONS_2",
            "usr/lib/x86_64-linux-gnu",
        ),
        *("Donaudampfschifffahrtsgesellschaft", "2024-01-31_123456789012345", "-" * 40),
    ]
    assert find_random_strings(spark, ranks, non_secrets) == []


def test_redact_merges_overlapping_spans_in_every_row(spark, ranks):
    text = f"é token={'ab12' * 5} and AKIA{'Q' * 16}."
    redacted_df = redact(
        find_secrets(make_text_df(spark, [(1, text), (1, text), (None, None)]), ranks),
        "#",
    )
    assert to_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, ""),
        (1, "é # and #."),
        (1, "é # and #."),
    ]
    assert find_secrets(make_text_df(spark, []), ranks).isEmpty()
