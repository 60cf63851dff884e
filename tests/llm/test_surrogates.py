"""Tests for replacing PII with surrogates. All names, addresses, numbers and keys are synthetic."""

import hmac
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from lakeprep.llm.entities import GIVEN_NAMES
from lakeprep.llm.surrogates import (
    assign_surrogates,
    hmac_sha256,
    replace_personal_data,
)
from lakeprep.sources.literals import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, collect_sorted, generate_text

KEY = b"made-up key"

# Maps each synthetic input to the regex its output must match.
FORMATS = {
    "Write to Jo.Bloggs7@mail.example.com.": r"Write to [A-Z][a-z]\.[A-Z][a-z]{5}\d@[a-z]{4}\.[a-z]{7}\.com\.",
    "иван@почта.рф": "[а-я]{4}@[а-я]{5}.рф",
    "+1 (202) 555-0143!": r"\+1 \(\d{3}\) \d{3}-\d{4}!",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "id 078-05-1120": r"id \d{3}-\d\d-\d{4}",
    "at 192.0.2.44:80": r"at [12]\d\d\.\d\.\d\.\d\d:80",
    "[2001:db8::8a2e:0370]:80": r"\[2001:[1-9a-f]{3}::[1-9a-f]{4}:0[1-9a-f]{2}0\]:80",
    "GB82 WEST 1234 5698 7654 32 BIC": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d BIC",
    "Herr Prof. Dr. Quarne": r"Herr Prof\. Dr\. (?!Quarne)[A-Z][a-z]{5}",
    "Dr. J.R. van der Quarne": r"Dr\. J\.R\. van der (?!Quarne)[A-Z][a-z]{5}",
    'TOKEN = "00AA11BB22CC33DD44EE"': 'TOKEN = "[0-9A-F]{20}"',
    "api_key: madeUp0madeUp0made": r"api_key: [a-z]{4}[A-Z][a-z]\d[a-z]{4}[A-Z][a-z]\d[a-z]{4}",
    "use sk-made-up-made-up-made-up": r"use sk(-[a-z]{4}-[a-z]{2}){3}",
    "Mr. O'Quarne-Velt": r"Mr\. [A-Z]'[A-Z][a-z]{5}-[A-Z][a-z]{3}",
}
# Maps each text with synthetic names to the name tokens that must be replaced.
LONG_NAMES = {
    "Mrs. Gwendolyn Quarne left. Quarne came back.": {"Gwendolyn", "Quarne"},
    "Anna B. Quarne": {"Anna", "Quarne"},
    "Juan Quarnez Veltido": {"Juan", "Quarnez", "Veltido"},
    "Maria de la Quarna": {"Maria", "Quarna"},
    "Mr. Velt Mrs. Quarne": {"Velt", "Quarne"},
}
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    None,
    "4111111111111112 v1.2.3.4.5 999.1.1.1 2019-12-10 a@b",
    "New York. Anna went. key: short1",
    "GB83 WEST 1234 5698 7654 32 Face::add 2019:12:10 20:15:00",
]
SAME_ENTITIES = [
    "Anna Quarne met Peter Velt ; Mrs. Quarne , QUARNE , Anna , Peter",
    "Ольга Квартова Иван Квартов Ελένη Κβάρτου",
    "jo@example.com JO@EXAMPLE.COM al@example.com 202-555-0143 +12025550143 4111111111111111 4111-1111-1111-1111",
    "jo@example.com",
    "2001:db8::ab:1, 2001:0DB8:0:0:0:0:00AB:0001, 2001:db8:ab::1, GB82WEST12345698765432, GB82 WEST 1234 5698 7654 32",
]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [*FORMATS, *LONG_NAMES, *TEXTS_WITHOUT_PII, *SAME_ENTITIES]
    return dict(
        zip(
            texts,
            collect_sorted(
                replace_personal_data(make_corpus(spark, enumerate(texts)), KEY)
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("text", FORMATS)
def test_surrogate_preserves_original_format(replaced, text):
    row = replaced[text]
    assert (
        re.fullmatch(FORMATS[text], row.text)
        and row.text != text
        and row.n_replaced == 1
    )


@pytest.mark.parametrize("text", LONG_NAMES)
def test_replaces_all_name_tokens_and_preserves_other_words(replaced, text):
    word_pairs = zip(
        re.findall(r"\w+", text), re.findall(r"\w+", replaced[text].text), strict=True
    )
    assert all(
        (before != after) == (before in LONG_NAMES[text])
        for before, after in word_pairs
    )


def test_texts_without_pii_are_unchanged(replaced):
    assert [
        (replaced[text].text, replaced[text].replaced_kinds)
        for text in TEXTS_WITHOUT_PII
    ] == [(text, []) for text in TEXTS_WITHOUT_PII]


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    female_name, female_surname, _, male_name, male_surname, _, _, *remaining_tokens = (
        replaced[SAME_ENTITIES[0]].text.split()
    )
    assert female_name in set(GIVEN_NAMES["Latin, female"]) - {
        "Anna"
    } and male_name in set(GIVEN_NAMES["Latin, male"]) - {"Peter"}
    assert (
        remaining_tokens[::2]
        == [female_surname, female_surname.upper(), female_name, male_name]
        and len({female_surname, male_surname, "Quarne", "Velt"}) == 4
    )

    (
        ru_female_name,
        ru_female_surname,
        ru_male_name,
        ru_male_surname,
        greek_name,
        greek_surname,
    ) = replaced[SAME_ENTITIES[1]].text.split()
    assert (
        ru_female_name in GIVEN_NAMES["Cyrillic, female"]
        and ru_male_name in GIVEN_NAMES["Cyrillic, male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{4}ов", ru_male_surname)
        and ru_female_surname == f"{ru_male_surname}а"
        and ru_male_surname != "Квартов"
    )
    assert greek_name in GIVEN_NAMES["Greek, female"] and re.fullmatch(
        "[Α-Ω][α-ω]{4}ου", greek_surname
    )


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    email, upper_email, other_email, phone, intl_phone, card, dashed_card = replaced[
        SAME_ENTITIES[2]
    ].text.split()
    assert (
        email == replaced[SAME_ENTITIES[3]].text != other_email
        and upper_email == email.upper()
    )
    assert (
        intl_phone == "+1" + phone.replace("-", "")
        and dashed_card.replace("-", "") == card
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert replaced[SAME_ENTITIES[2]].replaced_kinds == ["card", "email", "phone"]


def test_equivalent_ipv6_and_iban_formats_get_same_surrogate(replaced):
    *addresses, iban, spaced_iban = replaced[SAME_ENTITIES[4]].text.split(", ")
    compressed_ip, expanded_ip, other_ip = map(ipaddress.ip_address, addresses)
    assert compressed_ip == expanded_ip and compressed_ip not in (
        other_ip,
        ipaddress.ip_address("2001:db8::ab:1"),
    )
    assert iban == spaced_iban.replace(" ", "") != "GB82WEST12345698765432"
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_handles_different_key_null_ids_duplicates_and_long_text(spark, replaced):
    long_text = f"{generate_text('long', 30)} jo@example.com\n" * 1000
    rows = [
        (1, "jo@example.com"),
        (1, "jo@example.com"),
        (2, long_text),
        (None, "jo@example.com"),
    ]
    actual = [
        row.text
        for row in collect_sorted(
            replace_personal_data(make_corpus(spark, rows), b"another made-up key")
        )
    ]
    assert actual == [text.replace("jo@example.com", actual[0]) for _, text in rows]
    assert actual[0] not in ("jo@example.com", replaced["jo@example.com"].text)


def test_replaces_thousands_of_names_in_one_document(spark):
    names = [
        "".join(letters) + "strandquarn"
        for letters in product("BDKLMN", "aeiou", "bdgklmnprt", "aeiouy", "ns")
    ]
    names += [f"{names[0]}-Velt", f"{names[1]}er"]
    (row,) = collect_sorted(
        replace_personal_data(
            make_corpus(spark, [(1, "".join(f"Dr. {name}\n" for name in names))]), KEY
        )
    )
    surrogates = re.findall(r"Dr\. (.+)", row.text)
    assert list(map(len, surrogates)) == list(map(len, names)) and len(
        {*surrogates, *names}
    ) == 2 * len(names)
    assert "Velt" not in row.text


def test_surrogates_are_unique_when_format_value_space_is_exhausted(spark):
    names = [
        ("family_name", first + second) for first in "aeiou" for second in "aeiou"
    ][:20]
    addresses = [("ip", ".".join(str(n))) for n in range(1111, 1400)]
    addresses += [("ip", f"fe80:0:0:0:0:0:0:{n:x}") for n in range(1, 13)]
    rows = assign_surrogates(
        create_local_df(spark, names + addresses, "kind string, value string"), KEY
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(names + addresses)
    assert len(
        {row.surrogate for row in rows} | {row.value for row in rows}
    ) == 2 * len(rows)
    assert all(ipaddress.ip_address(row.surrogate) for row in rows if row.kind == "ip")


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, lit("é"))).first()
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()
