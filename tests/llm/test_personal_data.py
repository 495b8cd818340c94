"""PII detection and masking tests using reference regexes and hand-written cases. All addresses and numbers are synthetic."""

import re
from random import Random

import pandas as pd
import pytest

from tabstat.llm.jobs import masked_documents, personal_data_spans
from tabstat.llm.personal_data import (
    BASE_RECOGNIZERS,
    Recognizer,
    mask_personal_data,
    with_personal_data,
)
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, preserves_extra_columns, prose
from tests.support import plan_of, collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"

# Maps each input text to its expected (kind, matched text, score) detections.
CASES = {
    "🦊 é ann@mail.test.": [("email", "ann@mail.test", 0.75)],
    "E-Mail: a@b.c_d@e.f": [("email", "a@b.c", 1.0), ("email", "_d@e.f", 1.0)],
    "host 10.0.000255.1.7, 10.0.0.256, 1.2.3.99999999999": [
        ("ip", "10.0.000255.1", 1.0)
    ],
    "since version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    f"{CARD_NUMBER} (VISA), 4111-1111-1111-1112": [("card", CARD_NUMBER, 1.0)],
    f"invoice {CARD_NUMBER}": [("card", CARD_NUMBER, 0.5)],
    f"{CARD_NUMBER} 0000": [],
    "TÉL. +33 1 99 00 12 34 56 or +1 555 0100": [
        ("phone", "+33 1 99 00 12 34 56", 1.0)
    ],
    "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
    "IBAN BE68 5390 0754 7034 BIC ABCD": [("iban", "BE68 5390 0754 7034", 1.0)],
    "GB82WEST12345698765432, GB83WEST12345698765432": [
        ("iban", "GB82WEST12345698765432", 0.75)
    ],
    "at 2001:db8::8a2e:7334, 12:30:45, 1::2::3, add::bee:fed": [
        ("ipv6", "2001:db8::8a2e:7334", 0.5)
    ],
    "SSN 219-09-9999, not 666-12-3456": [("ssn", "219-09-9999", 0.625)],
    "219-09-9999, (202) 555-0143, 01.02.1980": [],
    "Phone (202) 555-0143, 030 23125 042": [
        ("national_phone", "(202) 555-0143", 0.5),
        ("national_phone", "030 23125 042", 0.5),
    ],
    "call about order 202 555 0143": [],
    "née le 29/02/1980, pas le 30/02/1980": [("birth_date", "29/02/1980", 0.5)],
    f"born{' ' * 36}1980-02-01": [("birth_date", "1980-02-01", 0.5)],
    f"born{' ' * 37}1980-02-01": [],
    f"stubborn{' ' * 36}1980-02-01": [],
    prose(1, 500): [],
}


@pytest.fixture(scope="module")
def found_in(spark):
    return dict(
        with_personal_data(make_documents_df(spark, list(enumerate(CASES))))
        .select("text", "spans")
        .collect()
    )


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_applies_validators_and_context_scoring(found_in, text):
    assert [
        (span.kind, text[span.start : span.end], span.score) for span in found_in[text]
    ] == CASES[text]


def test_base_recognizers_match_reference_regexes_on_random_text(spark):
    rng = Random(0)
    fragments = [
        *"0123456789..--  @@++()_%ab\né🦊",
        "a@b.c",
        "1.2.3",
        ".255",
        "256",
        CARD_NUMBER,
        "+1 202",
        "5550143",
        " order ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(120)))) for i in range(3000)
    ]
    base_kinds = {recognizer.kind for recognizer in BASE_RECOGNIZERS}
    seen_kinds = set()
    for row in with_personal_data(make_documents_df(spark, rows)).collect():
        spans = [span[:3] for span in row.spans if span.kind in base_kinds]
        assert spans == brute_force.find_high_confidence_pii(row.text)
        seen_kinds |= {kind for kind, *_ in spans}
    assert seen_kinds == base_kinds


def test_masking_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    expected_by_text = {
        None: None,
        "": "",
        "🦊 a@b.cd,\n1.2.3.4": "🦊 <EMAIL>,\n<IP>",
        "1.2.3.4@b.cd and x.1.2.3.4@b.4111 1111 1111 1111!": "<EMAIL> and <EMAIL>!",
    }
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id in (None, 1, 1) for text in expected_by_text]
    )
    masked = mask_personal_data(docs.selectExpr("*", "text AS original", "1 AS spans"))
    assert not re.search("Python|Arrow|Exchange", plan_of(masked))
    rows = masked.collect()
    assert (
        len(rows) == 12
        and preserves_extra_columns(rows)
        and all(row.text == expected_by_text[row.original] for row in rows)
    )
    assert all(row.spans == [] for row in rows if not row.text)
    assert mask_personal_data(make_documents_df(spark, [])).collect() == []


def test_very_long_texts_take_linear_time(spark):
    size = 500_000
    expected_by_text = {
        "7" * size + " @ +": "7" * size + " @ +",
        "+1" + " 1" * size: "+1" + " 1" * size,
        "a:1-" * size: "a:1-" * size,
        "a@" + "b." * size: "<EMAIL>.",
        "é 1.2.3.4 " * 30_000: "é <IP> " * 30_000,
        "🦊a" * size + " a@b.cd": "🦊a" * size + " <EMAIL>",
    }
    masked = mask_personal_data(
        make_documents_df(spark, list(enumerate(expected_by_text)))
    ).select("doc_id", "text")
    assert [
        text == expected
        for (_, text), expected in zip(
            collect_sorted_rows(masked), expected_by_text.values()
        )
    ] == [True] * len(expected_by_text)


def test_custom_recognizers_and_thresholds(spark):
    badge_recognizer = Recognizer(
        "badge", "B[0-9]{4}", 0.5, "staff", confirms=lambda match: match != "B0000"
    )
    docs = make_documents_df(spark, [(1, "staff B1234 B0000"), (2, "B1234 a@b.cd")])
    masked = mask_personal_data(docs, [badge_recognizer], min_score=0.7).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(masked) == [
        (1, "staff <BADGE> B0000"),
        (2, "B1234 a@b.cd"),
    ]


def test_pii_jobs_match_brute_force(spark, corpus_dir):
    texts = pd.read_parquet(f"{corpus_dir}/documents.parquet").set_index("doc_id").text
    rows = personal_data_spans(spark, corpus_dir).collect()
    masked = dict(
        masked_documents(spark, corpus_dir).select("doc_id", "text").collect()
    )
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.find_high_confidence_pii(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:7]) == [
            *counts,
            brute_force.sha256(serialized_spans),
            serialized_spans,
        ]
        assert (masked[row.doc_id] != texts[row.doc_id]) == bool(spans)
        assert brute_force.find_high_confidence_pii(masked[row.doc_id]) == []
