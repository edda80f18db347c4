"""Test PII masking and check detection against reference regexes. All addresses, numbers and names are synthetic."""

import hashlib
import math
import re

import pytest

from tests.llm.support import (
    TextGenerator,
    assert_adds_columns,
    collect_by_id,
    documents,
    make_edge_case_documents,
)
from tests.support import get_physical_plan, collect_rows
from unspent.llm import queries
from unspent.llm.personal_data import sanitize


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_entities_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "x.y",
        "@",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "🙂",
        "é",
        "\n",
    ]
    fragments += ["1", "25", "256", "0007"]
    fragments += [
        "192.0.2.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+30569309025904",
    ]
    generator = TextGenerator(4)
    texts = [
        None,
        "",
        *(
            "".join(generator.choices(fragments, k=generator.randint(1, 25)))
            for _ in range(1500)
        ),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for doc_id, *counts, digest, spans, _ in collect_rows(
        queries.personal_data(spark, str(tmp_path))
    ):
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(texts[doc_id])
        ]
        assert [
            span for span in spans.split(",") if span.split(":")[0] in REFERENCE_RULES
        ] == expected
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def test_terms_are_removed_generalised_or_kept_by_disclosure_risk(spark):
    generator = TextGenerator(5)
    texts = [
        f"Ask Zorblat of Quixville {generator.word()} at zb@example.org today"
        for _ in range(6)
    ]
    texts += [
        "Quixville has a lake",
        "A road to Quixville",
        "Seen once: Vantroy vt@example.org",
    ]
    texts += [f"Ask of {generator.text(10)} at noon today" for _ in range(91)]
    assert 0.8 < math.log((6 / 8) / (6 / 100)) / -math.log(6 / 100) < 0.95
    result_df = sanitize(documents(spark, texts))
    sanitized = collect_by_id(result_df, "sanitized_text")
    assert sanitized[0] == f"Ask  of [NAME] {texts[0].split()[4]} at [EMAIL] today"
    assert [span.kind for span in collect_by_id(result_df, "spans")[0]] == [
        "removed",
        "generalised",
        "email",
    ]
    assert sanitized[8] == "[NAME] once: [NAME] [EMAIL]"
    assert all(sanitized[doc_id] == texts[doc_id] for doc_id in (6, 7, *range(9, 100)))


def test_masks_only_entity_and_nearby_name_in_duplicate_texts(spark):
    texts = ["Zorblat is at 192.0.2.7"] * 5 + [
        TextGenerator(seed).text(10) for seed in range(20)
    ]
    assert (
        collect_by_id(sanitize(documents(spark, texts)), "sanitized_text")[0]
        == "[NAME] is at [IP]"
    )


def test_masks_name_near_rare_entity_and_preserves_unrelated_rare_words(spark):
    generator = TextGenerator(26)
    unrelated_text = f"Quixville {generator.text(30)}"
    texts = [
        f"{unrelated_text}. Ask Vantroy at vt@example.org",
        "Ask Zorblat at 192.0.2.7",
        "192.0.2.7 belongs to Zorblat",
    ]
    texts += [f"Ask at {generator.text(10)}" for _ in range(97)]
    expected = [
        f"{unrelated_text}. Ask [NAME] at [EMAIL]",
        "Ask [NAME] at [IP]",
        "[IP] belongs to [NAME]",
        *texts[3:],
    ]
    assert collect_by_id(sanitize(documents(spark, texts)), "sanitized_text") == dict(
        enumerate(expected)
    )


def test_masks_overlapping_spans_and_preserves_surrounding_text(spark):
    bom = "\N{BYTE ORDER MARK}"
    texts = [f"{bom}🙂 root@192.0.2.1{bom} é +1 192.0.2.100 55 end", "a@b.c"]
    sanitized = collect_by_id(sanitize(documents(spark, texts)), "sanitized_text")
    assert sanitized == {0: f"{bom}🙂 [EMAIL]{bom} é [PHONE] end", 1: "[EMAIL]"}


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(spark):
    addresses = " ".join(f"user{i}@example.org" for i in range(20_000))
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        addresses,
    ]
    sanitized = collect_by_id(sanitize(documents(spark, texts)), "sanitized_text")
    assert sanitized == dict(
        enumerate([*texts[:3], "[EMAIL]", " ".join(["[EMAIL]"] * 20_000)])
    )


@pytest.mark.parametrize("rows", [0, 100])
def test_edge_case_and_empty_inputs_pass_through_without_python_udfs(spark, rows):
    input_df = make_edge_case_documents(spark).limit(rows)
    result_df = sanitize(input_df)
    assert_adds_columns(result_df, input_df, "spans", "sanitized_text")
    assert result_df.where("size(spans) > 0 OR NOT sanitized_text <=> text").isEmpty()
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
