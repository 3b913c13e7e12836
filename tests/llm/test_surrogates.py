"""Tests for PII detection and pseudonymization. All names, numbers and credentials here are synthetic."""

import random
import re

import pyarrow.compute as pc
import pytest

from linentrace.llm import entities
from linentrace.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    generate_surrogate,
    passes_luhn,
)
from linentrace.llm.surrogates import replace_personal_data
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    add_conflicting_columns,
)
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "write to Éva.34@mail7.example.com###",
            [("email", "Éva.34@mail7.example.com")],
        ),
        (
            "+1 (017) 555-0113 10.0.0.255.",
            [("phone", "(017) 555-0113"), ("ip", "10.0.0.255")],
        ),
        (
            "+44 20 7946 0958 or 090-1234-5678",
            [("phone", "20 7946 0958"), ("phone", "90-1234-5678")],
        ),
        (
            "4111 1111 1111 1111, 1234567812345678!!",
            [("card", "4111 1111 1111 1111"), ("card", "1234567812345678")],
        ),
        (
            "000-12-3456 GB82 WEST 1234 5698 7654 32",
            [("ssn", "000-12-3456"), ("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            'TOKEN = "00ff00ff00ff", password: madeup123',
            [("secret", "00ff00ff00ff"), ("secret", "madeup123")],
        ),
        ("2001:db8:0:0:0:0:0:1", [("ipv6", "2001:db8:0:0:0:0:0:1")]),
        (
            "Mary McLean left. McLean and Marya",
            [("name", "Mary"), ("name", "McLean"), ("name", "McLean")],
        ),
        (
            "Dr. Okoro и Ольга Зорина",
            [("name", "Okoro"), ("name", "Ольга"), ("name", "Зорина")],
        ),
        (
            "2001:db8::8a2e:7334, fe80::1.",
            [("ipv6", "2001:db8::8a2e:7334"), ("ipv6", "fe80::1")],
        ),
        (
            "Dr. Mary Jane Quill",
            [("name", "Mary"), ("name", "Jane"), ("name", "Quill")],
        ),
        (
            "John F. Quill, Mr. J.R. Xan",
            [("name", "John"), ("name", "Quill"), ("name", "Xan")],
        ),
        (
            "Juan Quill Xan Dr. Okoro",
            [("name", "Juan"), ("name", "Quill"), ("name", "Xan"), ("name", "Okoro")],
        ),
        (
            "Hans van der Quill, Herr Xan von Werk",
            [("name", "Hans"), ("name", "Quill"), ("name", "Xan")],
        ),
        (
            "John O'Quill. BY O'QUILL'S HAND",
            [("name", "John"), ("name", "O'Quill"), ("name", "O'QUILL")],
        ),
        ("face::add(values[1000::2]) at 12:30:45", []),
        ("山本花子と田中さん", [("name", "山本"), ("name", "花子"), ("name", "田中")]),
        (
            "CC BY-NC 4.0, v1.2.3.4.5, 999.1.1.1, 01-02-2024, 1700000000000, 3.1415926535897932",
            [],
        ),
        ("Mary had a secret: something. The The", []),
    ],
)
def test_find_mentions(text, expected):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ] == expected
    for kind, _ in expected:
        prefilter = (
            entities.NAME_PREFILTER_PATTERN
            if kind == "name"
            else entities.STRUCTURED_PII_PREFILTER_PATTERN
        )
        assert pc.match_substring_regex(text, prefilter).as_py()


def pseudonymize_texts(spark, texts, secret="made up"):
    return [
        text
        for _, text in collect_rows(
            replace_personal_data(make_corpus(spark, enumerate(texts)), secret),
            "doc_id",
            "text",
        )
    ]


def test_preserves_formats_check_digits_and_coreference(spark):
    def format_mask(text):
        return re.sub(
            "[a-z]",
            "a",
            re.sub("[A-Z]", "A", re.sub("[а-я]", "я", re.sub("[0-9]", "9", text))),
        )

    texts = [
        "Jo.12@post.example.org",
        "jo.12@post.example.org",
        "иван@example.org",
        "+1 (017) 555-0113",
        "017-555-0113",
    ]
    texts += [
        "4111-1111-1111-1111",
        "GB82 WEST 1234 5698 7654 32",
        "at 192.0.2.17.",
        'key = "00ff00ff00ff"',
    ]
    replaced = pseudonymize_texts(spark, texts)
    assert all(
        after != before and format_mask(after) == format_mask(before)
        for before, after in zip(texts, replaced, strict=True)
    )
    assert replaced[0].lower() == replaced[1] and replaced[1].endswith(".org")
    assert re.sub(r"\D", "", replaced[3]) == "1" + replaced[4].replace("-", "")
    assert replaced[5][0] == "4" and passes_luhn(replaced[5].replace("-", ""))
    assert replaced[6][:2] == "GB" and iban_remainder(replaced[6].replace(" ", "")) == 1
    assert [mention.kind for mention in find_mentions(replaced[7])] == ["ip"]
    assert re.fullmatch('key = "[0-9a-f]{12}"', replaced[8])
    assert pseudonymize_texts(spark, texts[::-1]) == replaced[::-1]
    assert not set(pseudonymize_texts(spark, texts, "another")) & set(replaced)


@pytest.mark.parametrize(
    ("text", "script", "gender"),
    [
        ("Laura Quill", "LATIN", "female"),
        ("Mr. Xan Quill", "LATIN", "male"),
        ("Иван Зорин", "CYRILLIC", "male"),
        ("佐藤恵子", "CJK", "female"),
    ],
)
def test_given_name_surrogates_preserve_gender_and_script(text, script, gender):
    (form,) = [
        mention.form
        for mention in find_mentions(text)
        if mention.form.startswith("given")
    ]
    assert {
        generate_surrogate("name", form, 0, random.Random(seed)) for seed in range(50)
    } <= set(GIVEN_NAMES[script, gender].split())


def test_name_surrogates_are_consistent_within_and_across_documents(spark):
    first, second, third = pseudonymize_texts(
        spark, ["Mary Quill met John Quill. Mary left.", "Ms. Quill", "Анна Зорина"]
    )
    given_name, family_name, other_given_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. \1 left\.", first
    ).groups()
    assert second == f"Ms. {family_name}"
    assert (
        len({given_name, family_name, other_given_name, "Mary", "Quill", "John"}) == 6
    )
    assert re.fullmatch("[А-Я][а-я]+[ая] [А-Я][а-я]+а", third)


def test_replaces_multipart_names_and_matches_case_insensitively(spark):
    (text,) = pseudonymize_texts(
        spark, ["Mary Jane F. von Quiß wrote it. Signed: MARY QUISS"]
    )
    given_name, middle_name, family_name, signature = re.fullmatch(
        r"(\w+) (\w+) F\. von (\w+) wrote it\. Signed: (.+)", text
    ).groups()
    assert len({given_name, middle_name, family_name, "Mary", "Jane", "Quiß"}) == 6
    assert signature == f"{given_name} {family_name}".upper()


def test_surrogates_stay_unique_when_candidates_collide(spark):
    addresses = [f"1.{i // 81 + 1}.{i // 9 % 9 + 1}.{i % 9 + 1}" for i in range(300)]
    names = [
        f"Mr. Qu{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    ] + ["Mr. Smith"]
    texts = addresses + names
    replaced = pseudonymize_texts(spark, texts * 2)
    assert replaced[: len(texts)] == replaced[len(texts) :]
    assert len(set(replaced) - set(texts)) == len(texts)


def test_handles_edge_case_rows(spark):
    email = "jo@example.org"
    rows = [
        (None, email),
        (1, None),
        (2, ""),
        (3, email),
        (3, email),
        (3, "clean"),
        (4, "a" * 1_000_000 + f" 🙂 {email}"),
    ]
    result = replace_personal_data(
        add_conflicting_columns(make_corpus(spark, rows), "replacements"), "made up"
    )
    actual = collect_rows(result.selectExpr("doc_id", "size(replacements)", "text"))
    surrogate = actual[0][2]
    assert surrogate != email
    assert actual == [
        (None, 1, surrogate),
        (1, 0, None),
        (2, 0, ""),
        (3, 0, "clean"),
        *[(3, 1, surrogate)] * 2,
        (4, 1, rows[-1][1].replace(email, surrogate)),
    ]
    assert_columns_preserved(result)


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymize_texts(spark, [], "")
