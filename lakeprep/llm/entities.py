"""Detect personally identifiable information (PII) in text with regular expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sort_array,
    split,
    transform,
    when,
)

from lakeprep.llm.columns import total, split_words

# Common given names, by script and gender.
GIVEN_NAMES = {
    "Latin, female": (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer Jessica Julia "
        "Laura Linda Lisa Lucía Maria Marie Mary Monika Olivia Patricia Petra Sarah Sofia Susan Ursula"
    ).split(),
    "Latin, male": (
        "Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John Joseph José "
        "Juan Jürgen Klaus Louis Luis Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    "Cyrillic, female": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Cyrillic, male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Greek, female": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "Greek, male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics, surname particles, and keywords that precede a secret in an assignment.
_TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
_SURNAME_PARTICLES = "da de del den der di du la van von".split()
_SECRET_KEYWORDS = "key password secret token".split()

# IBAN (ISO 13616) lengths, mapped to the countries that use them.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "MK|SI",
    20: "AT|BA|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
# Match only global and local unicast addresses, to avoid false positives on code such as "Face::add".
_IPV6_GROUP = r"(?::[\da-f]{1,4}+)"
_IPV6 = rf"(?i:(?:[23][\da-f]|f[c-e])[\da-f]{{2}}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}+:{_IPV6_GROUP}{{1,6}}+))"
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}++)?"

PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}+",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "iban": "|".join(
        rf"(?:{codes})\d\d(?: ?[\dA-Z]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    "ip": f"{_IPV4}|{_IPV6}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
    "secret": (
        r"AKIA[A-Z0-9]{16}|gh[pousr]_\w{30,}+|sk-[\w-]{20,}+|(?=[\w/+-]{16})"
        rf"""(?<=(?i:{"|".join(_SECRET_KEYWORDS)})["']? ?[=:] ?["']?)(?=[\w/+-]*\d)(?=[\w/+-]*[A-Za-z])[\w/+-]++"""
    ),
}

# Non-identifying prefixes of a mention: a phone country code, or a key's issuer prefix.
PUBLIC_PREFIXES = {
    "phone": r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
    "secret": r"AKIA|gh[pousr]_|sk-",
}


def build_mention_pattern(text: Column, given_names: Iterable[str]) -> Column:
    """Build a per-row regex that matches every candidate PII mention in ``text``.

    A person's name is detected as titles or known given names followed by one or two capitalised words.
    Each word of a detected name then matches anywhere in the text, even on its own.
    Initials and particles such as "van" may appear between the words, but are not mentions.
    """
    given_name = f"(?:{'|'.join(map(re.escape, given_names)) or '(?!)'})"
    title = rf"(?:(?:{'|'.join(_TITLES)})\.? )"
    initial_or_particle = rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(_SURNAME_PARTICLES)}) )"
    name_part = f"{initial_or_particle}{{0,5}}+(?!{title}){_NAME_WORD}{_END}"
    name_trigger = rf"{title}{{1,4}}+|(?=({given_name}) (?!\1{_END}){name_part})"
    full_name = f"(?:{given_name} ){{0,2}}{name_part}(?: (?!{given_name} {name_part}){name_part})?"
    person_pattern = rf"(?=\p{{Lu}}){_START}(?:{name_trigger})({full_name})"
    detected_names = array_join(regexp_extract_all(text, lit(person_pattern), 2), " ")
    name_words = array_distinct(
        split_words(regexp_replace(detected_names, _START + initial_or_particle, ""))
    )
    pattern_prefix = rf"{_START}(?:{'|'.join(PATTERNS.values())}|(?=\p{{Lu}})(?iu:(?!)"
    return concat(lit(pattern_prefix), _build_alternation(name_words), lit(f")){_END}"))


def _build_alternation(words: Column) -> Column:
    """Build a ``|``-prefixed regex branch for each word, ordering longer words before their prefixes.

    Branches are grouped by their first two letters, so name-heavy texts don't test every word against every name.
    """
    branches = concat_ws("|", lit(""), sort_array(words, asc=False))
    return regexp_replace(
        branches, r"\|(([^|]{2})[^|]*+(?:\|\2[^|]*+)*+)", "|(?=$2)(?:$1)"
    )


def classify_mention(mention: Column, given_names: Iterable[str]) -> Column:
    """Classify a mention as a ``PATTERNS`` key, ``given_name`` or ``family_name``, or null if its checksum fails."""

    def matches_pattern(pattern: str) -> Column:
        return mention.rlike(f"^(?:{pattern})$")

    entity_type = when(
        matches_pattern(PATTERNS["card"]),
        when(luhn_sum(strip_separators(mention)) % 10 == 0, "card"),
    )
    entity_type = entity_type.when(
        matches_pattern(PATTERNS["iban"]),
        when(iban_remainder(strip_separators(mention)) == 1, "iban"),
    )
    for name in ("email", "social_security", "ip", "phone"):
        entity_type = entity_type.when(matches_pattern(PATTERNS[name]), name)
    return (
        entity_type.when(
            mention.rlike(rf"\d|^(?:{PUBLIC_PREFIXES['secret']})"), "secret"
        )
        .when(lower(mention).isin([name.lower() for name in given_names]), "given_name")
        .otherwise("family_name")
    )


def strip_separators(number: Column) -> Column:
    """Remove all characters except digits and uppercase letters."""
    return regexp_replace(number, r"[^\dA-Z]", "")


def normalize_ip_address(address: Column) -> Column:
    """Return an IP address in lowercase, with ``::`` expanded and leading zeros removed."""
    omitted_groups = repeat(lit("0:"), 8 - regexp_count(address, lit(r"\w+")))
    return regexp_replace(
        replace(lower(address), lit("::"), concat(lit(":"), omitted_groups)),
        r"\b0+\B",
        "",
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces. It is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(
        split(regexp_replace(iban, "^(.{4})(.*)", "$2$1"), ""), lit(0), update_remainder
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a card number. It is a multiple of ten for a valid number."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    return total(transform(split(reverse(digits), ""), weight_digit))
