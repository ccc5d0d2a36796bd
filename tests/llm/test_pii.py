"""Test PII detection against reference regexes, and disclosure risk against hand-computed examples.

All addresses, numbers and names here are synthetic.
"""

import random
import re
from collections import Counter
from itertools import product

import pytest

from earshot.llm.pii import DisclosurePolicy, sanitize
from tests.llm.corpus import make_documents_df

CARD = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
MASKING_CASES = {
    None: None,
    "": "",
    "nothing here, 12 34": "nothing here, 12 34",
    "😀é a.b@mail.example.com, then 10.0.0.255.": "😀é [EMAIL], then [IP].",
    f"pay {CARD} or call +1 (555) 010-9999!": "pay [CARD] or call [PHONE]!",
    "1.2.3.256, 4111 1111 1111 1112, +1 234": "1.2.3.256, 4111 1111 1111 1112, +1 234",
    "at root@10.1.2.3 now": "at [EMAIL] now",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "000000000000001.2.3.4 99999999999999999999999.1.1.1": "[IP] 99999999999999999999999.1.1.1",
}
LONG_TEXT = f"{'a' * 300_000} {'7' * 300_000} x@y{'.z' * 50_000} {CARD}"


def fuzzed(seed):
    fragments = [
        "a",
        "é",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        ")",
        "\n",
        "1",
        "25",
        "300",
        "4111",
        "1.2",
        "b.c",
        "+49 30",
        CARD,
    ]
    return "".join(random.Random(seed).choices(fragments, k=30))


def reference_spans(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate([*MASKING_CASES, *map(fuzzed, range(300))]))


@pytest.fixture(scope="module")
def sanitized(spark, texts):
    docs_df = make_documents_df(
        spark,
        [
            *texts.items(),
            (3, texts[3]),
            (None, texts[4]),
            (-1, LONG_TEXT),
            (-2, "é a@b.c " * 50_000),
        ],
    )
    return sanitize(docs_df, DisclosurePolicy(min_texts=1000)).collect()


def test_spans_match_reference_regexes(sanitized, texts):
    actual = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in sanitized
        if row.doc_id in texts
    }
    assert actual == {doc_id: reference_spans(text) for doc_id, text in texts.items()}


def test_masks_entities_and_preserves_other_data(sanitized, texts):
    masked = {row.doc_id: row.text for row in sanitized}
    assert [masked[doc_id] for doc_id in range(len(MASKING_CASES))] == list(
        MASKING_CASES.values()
    )
    assert masked[None] == masked[4]
    assert Counter(row.doc_id for row in sanitized) == Counter(
        [*texts, 3, None, -1, -2]
    )
    assert {(row.kind, row.text_id, row["odd.name"]) for row in sanitized} == {
        ("extra",) * 3
    }


def test_long_character_runs_and_entity_lists_are_fully_scanned(sanitized):
    masked = {row.doc_id: row.text for row in sanitized}
    assert masked[-1] == f"{LONG_TEXT[:600_002]}[EMAIL] [CARD]"
    assert masked[-2] == "é [EMAIL] " * 50_000


def test_disclosing_terms_are_removed_or_generalized(spark):
    # The email address is in 2 of 200 documents. "Quillon" occurs only in those, so its disclosure score is 1. "falconer"
    # and "Ostrava" are in 4, scoring log(50) / log(100) = 0.85. "the" is in all, and "wrote" co-occurs with the address once.
    rows = [
        (
            0,
            f"Quillon the falconer wrote q@example.org in Ostrava.{' the' * 50} quillon",
        ),
        (1, "the falconer Quillon, Ostrava: Q@example.org"),
        (2, "the falconer of Ostrava"),
        (3, "the other falconer in Ostrava"),
        (4, "the only hermit h@example.org"),
        *((n, "the rest") for n in range(5, 200)),
    ]
    policy = DisclosurePolicy(broader_terms={"falconer": "[OCCUPATION]"})
    actual = {
        row.doc_id: row
        for row in sanitize(make_documents_df(spark, rows), policy).collect()
    }
    assert actual[0].text == f" the [OCCUPATION] wrote [EMAIL] in [NAME].{' the' * 50} "
    assert list(map(tuple, actual[1].spans)) == [
        ("email", 31, 44),
        ("term", 4, 12),
        ("term", 13, 20),
        ("term", 22, 29),
    ]
    assert (actual[2].text, actual[2].spans) == (rows[2][1], [])
    assert actual[4].text == "the only hermit [EMAIL]"


def test_disclosing_terms_are_detected_regardless_of_position(spark):
    # Each name occurs only in documents containing its PII entity. "Quillon" is always far from the entity, "Marwick" is
    # near it in 2 of 10 documents, "Tessaly" is separated from it by a non-card number, and "müller" overlaps it.
    filler = " the" * 100
    expected = {
        **{
            f"Quillon{filler} {n} q@example.org": f"{filler} {n} [EMAIL]"
            for n in range(2)
        },
        **{f"Marwick {n} m@example.org": f" {n} [EMAIL]" for n in range(2)},
        **{
            f"Marwick{filler} {n} m@example.org": f"{filler} {n} [EMAIL]"
            for n in range(8)
        },
        **{f"Tessaly 1{n}, {CARD}": f" 1{n}, [CARD]" for n in range(2)},
        **{f"{n} müller@example.org": f"{n} [EMAIL]" for n in range(2)},
        "the hermit h@example.org": "the hermit [EMAIL]",
        "the rest": "the rest",
    }
    texts = [*expected, "the hermit h@example.org", *["the rest"] * 200]
    actual = {
        row.doc_id: row.text
        for row in sanitize(make_documents_df(spark, enumerate(texts))).collect()
    }
    assert actual == {n: expected[text] for n, text in enumerate(texts)}


def test_removes_all_names_from_long_email_list_shared_by_two_documents(spark):
    names = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    email_list = "".join(f"{name} {name}@example.org\n" for name in names)
    rows = [(0, f"{email_list}0"), (1, f"{email_list}1"), (2, "the rest")]
    actual = {
        row.doc_id: row.text
        for row in sanitize(make_documents_df(spark, rows)).collect()
    }
    assert actual == {n: " [EMAIL]\n" * len(names) + str(n) for n in range(2)} | {
        2: "the rest"
    }


def test_handles_empty_input(spark):
    assert sanitize(make_documents_df(spark, [])).collect() == []
