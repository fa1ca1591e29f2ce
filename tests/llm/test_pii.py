"""All addresses and numbers here are made up for the tests, or are published test values."""

import hashlib
import random
import re

from airstate.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


def passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall(r"\d", match)) <= 15,
    ),
}


def base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts: list) -> list[list[tuple]]:
    detections = pii.detect_pii(with_conflicting_columns(documents(spark, texts)))
    assert not re.search(
        "Python|Arrow(Eval|Map)|Exchange", get_executed_plan(detections)
    )
    return [
        [tuple(span.values()) for span in spans]
        for _, spans in sorted(collect_tuples(detections))
    ]


def test_base_spans_match_reference_rules(spark):
    fragments = [
        *(
            "a@b.co",
            "@",
            "x.y",
            "_",
            "+",
            "-",
            " ",
            " ",
            ".",
            "(",
            ")",
            "😀",
            "é",
            "\n",
            "7",
            "0",
        ),
        *(
            "1.2.3.4",
            "256",
            "00255",
            "4111 1111 1111 1111",
            "378282246310005",
            "+1 (555) 010-9999",
        ),
    ]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=12)) for _ in range(3000)
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert [span[:3] for span in spans if span[0] in REFERENCE_RULES] == base_spans(
            text or ""
        )


def test_detects_extended_types_by_checksum_and_context_and_handles_long_inputs(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 4, 31, 0.85)],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "my SSN is 123-45-6789": [("ssn", 10, 21, 0.75)],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "routing 123456780": [("routing", 8, 17, 0.55)],
        "routing 123456781": [],
        "call 555-010-9999": [("local_phone", 5, 17, 0.65)],
        "(555) 010-9999": [("area_phone", 0, 14, 0.55)],
        "+1 (555) 010-9999": [("phone", 0, 17, 0.6)],
        "version 1.2.3.4": [("ip", 8, 15, 0.3)],
        "12 4111111111111111": [("embedded_card", 3, 19, 0.6)],
        "order 12 4111111111111111": [],
        "a" * 500_000 + " @ " + "1 " * 200_000 + "2" * 500_000: [],
        "x@" + "y." * 100_000 + "z": [("email", 0, 200_003, 0.8)],
        "é a@b.co"
        * 20_000: [
            ("email", offset + 2, offset + 8, 0.8) for offset in range(0, 160_000, 8)
        ],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_redaction_changes_only_pii_spans_and_n_chars(spark):
    cases = {
        None: None,
        "": "",
        "nothing here but 12": "nothing here but 12",
        "😀 a@b.co,\ufeff10.0.0.1\ufeff é": "😀 <EMAIL>,\ufeff<IP>\ufeff é",
        "1.2.3.4@b.co": "<EMAIL>",
        "10.0.0.1 4111 1111 1111 1111": "<IP> <EMBEDDED_CARD>",
        "é a@b.co" * 20_000: "é <EMAIL>" * 20_000,
    }
    docs = with_conflicting_columns(documents(spark, cases)).selectExpr(
        "*", "length(text) AS n_chars"
    )
    redacted = pii.redact(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [(text, None if text is None else len(text)) for text in cases.values()]
    assert_rows_equal(collect_tuples(redacted, "text", "n_chars"), expected)
    assert pii.redact(docs.limit(0)).isEmpty()


def test_personal_data_query_counts_and_hashes_base_spans(spark, data_dir):
    texts = read_texts(data_dir)
    for doc_id, *counts, digest, reported_spans in collect_tuples(
        queries.personal_data(spark, data_dir)
    ):
        spans = base_spans(texts.pop(doc_id))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert reported_spans.startswith(serialized_spans)
    assert not texts
