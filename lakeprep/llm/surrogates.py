"""Pseudonymization of personal data (PII) with keyed, format-preserving surrogates, in pure Spark SQL.

An *entity* is a kind and a normalized value. Entities map one-to-one to surrogates across the
corpus, so a model can still learn that two mentions refer to the same entity.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from lakeprep.llm.columns import join_document_results, document_key, let, make_struct
from lakeprep.llm.entities import (
    GIVEN_NAMES,
    PUBLIC_PREFIXES,
    normalize_ip_address,
    iban_remainder,
    classify_mention,
    luhn_sum,
    build_mention_pattern,
    strip_separators,
)
from lakeprep.operators.joins import join_salted
from lakeprep.workspace import stage, stage_with_count

_ENTITY_KEYS = ["kind", "value"]
_NUMERIC_KINDS = ("card", "iban", "phone", "social_security")
# After this many collisions, an entity's format is considered exhausted and its surrogate grows by one character.
_ATTEMPTS_PER_LENGTH = 4

# Maps regex character classes to replacement alphabets. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "بتجدرسكلمن",
    r"\p{IsHebrew}": "בגדהלמנסרת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴",
    r"\p{L}": "bcdfghklmnprstvz",
}
_HEX_ALPHABETS = {r"\d": "0123456789", "[a-f]": "abcdef"}
_NONZERO_HEX = "123456789abcdef"
# Matches gendered suffixes of family names.
_GENDERED_ENDING = r"(?<=..)(?:[ое]ва?|ина?|ский|ская|[οηα]ς|ου|sk[ia]|ová)$"


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace the personal data in ``text``, and add ``n_replaced`` and the sorted ``replaced_kinds``.

    Detects email and IP addresses, phone, card, bank account and social security numbers, secrets
    and person names. A surrogate preserves the kind, separators and case of its mention. Card and
    account numbers keep a valid checksum, letters keep their script, family names keep their gendered
    suffix, and a given name is replaced by another from the same list in ``given_names``.

    Surrogates are derived from ``key`` with HMAC-SHA256. Given names are permuted, so they cannot
    collide. Any other surrogate is regenerated if it collides with an original value anywhere in the
    corpus, or with the candidate of an entity that sorts first. Query plans expose values derived
    from the key, so protect them like the key itself. Null and empty texts, and texts without
    personal data, are returned unchanged.
    """
    all_names = list(chain.from_iterable(given_names.values()))
    pattern = build_mention_pattern(col("text"), all_names)
    mentions = stage(_extract_mentions(documents, pattern, all_names))
    entities = mentions.filter("kind IS NOT NULL").select(*_ENTITY_KEYS).distinct()
    surrogates = assign_surrogates(entities, key, given_names)
    document_edits = (
        join_salted(
            mentions, surrogates, _ENTITY_KEYS, ["document", "position"], "left"
        )
        .select(
            "document",
            make_struct(
                position=col("position"), kind=col("kind"), text=_format_surrogate()
            ).alias("edit"),
        )
        .groupBy("document")
        .agg(sort_array(collect_set("edit")).alias("edits"))
    )

    def apply_edits(result: Column) -> Column:
        edits = result["edits"]
        segments = zip_with(
            split("text", pattern),
            edits["text"],
            lambda segment, replacement: concat_ws("", segment, replacement),
        )
        kinds = coalesce(array_compact(edits["kind"]), array())
        return make_struct(
            text=when(edits.isNull(), col("text")).otherwise(array_join(segments, "")),
            n_replaced=size(kinds),
            replaced_kinds=sort_array(array_distinct(kinds)),
        )

    return join_document_results(documents, stage(document_edits), apply_edits)


def assign_surrogates(
    entities: DataFrame,
    key: bytes,
    given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Assign each of the distinct ``entities`` (``kind``, ``value``) a ``surrogate`` unique within its kind."""
    entities = stage(entities)
    is_given_name = col("kind") == "given_name"
    name_surrogates = entities.filter(is_given_name).withColumn(
        "surrogate", _build_name_mapping(key, given_names)[col("value")]
    )
    pending = entities.filter(~is_given_name)
    assigned = [name_surrogates]
    reserved = [pending.toDF("kind", "surrogate")]
    for attempt in count():
        candidates = stage(
            pending.withColumn(
                "surrogate",
                _SurrogateAttempt(key, attempt).surrogate(col("kind"), col("value")),
            )
        )
        # Reserved surrogates get an empty value, which sorts first and so takes precedence over any candidate.
        combined = candidates.unionByName(
            reduce(DataFrame.union, reserved).withColumn("value", lit(""))
        )
        accepted = stage(
            combined.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .filter("value != ''")
        )
        assigned.append(accepted)
        reserved.append(accepted.select("kind", "surrogate"))
        pending, n_pending = stage_with_count(
            pending.join(accepted, _ENTITY_KEYS, "left_anti")
        )
        if not n_pending:
            return reduce(DataFrame.unionByName, assigned)


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _extract_mentions(
    documents: DataFrame, pattern: Column, given_names: Sequence[str]
) -> DataFrame:
    """Return one row per mention with its position, non-sensitive ``prefix``, ``body`` and entity keys."""
    kind, body = col("kind"), col("body")
    prefixes = (
        when(kind == name, regexp_extract("mention", f"^(?:{prefix})", 0))
        for name, prefix in PUBLIC_PREFIXES.items()
    )
    normalized_value = (
        when(kind.isin(*_NUMERIC_KINDS), strip_separators(body))
        .when(kind == "ip", normalize_ip_address(body))
        .when(kind == "secret", body)
        .otherwise(lower(body))
    )
    return (
        documents.select(
            document_key().alias("document"),
            regexp_extract_all("text", pattern, 0).alias("mentions"),
        )
        .select("document", posexplode_outer("mentions").alias("position", "mention"))
        .filter("mention IS NOT NULL")
        .withColumn("kind", classify_mention(col("mention"), given_names))
        .withColumn("prefix", coalesce(*prefixes, lit("")))
        .withColumn("body", expr("substring(mention, length(prefix) + 1)"))
        .select(
            "document",
            "position",
            "prefix",
            "body",
            "kind",
            normalized_value.alias("value"),
        )
    )


def _build_name_mapping(key: bytes, given_names: Mapping[str, Sequence[str]]) -> Column:
    """Map each given name to its successor in a keyed cyclic permutation of its list."""
    successors: dict[str, str] = {}
    for names in given_names.values():
        cycle = sorted(
            {name.lower() for name in names},
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        if len(cycle) < 2 or not successors.keys().isdisjoint(cycle):
            raise ValueError(
                "each list of given names needs two or more names, and none of another list"
            )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return str_to_map(lit(",".join(map(":".join, successors.items()))))


class _SurrogateAttempt:
    """Generates the candidate surrogates for a single assignment attempt."""

    def __init__(self, key: bytes, attempt: int) -> None:
        self._key = key
        self._attempt = attempt
        self._growth = attempt // _ATTEMPTS_PER_LENGTH

    def surrogate(self, kind: Column, value: Column) -> Column:
        """Generate a candidate. Family names are seeded by stem, so male and female forms stay consistent."""
        stem = when(
            kind == "family_name", regexp_replace(value, _GENDERED_ENDING, "")
        ).otherwise(value)
        seed = hmac_sha256(
            self._key, concat_ws(":", kind, lit(str(self._attempt)), stem)
        )
        # Preserve the top-level domain of email addresses and the issuer or region prefix of numbers.
        prefix_length = when(kind == "iban", 2).otherwise(
            kind.isin(*_NUMERIC_KINDS).cast("int")
        )
        suffix_length = (
            when(kind == "email", length(substring_index(value, ".", -1)) + 1)
            .when(kind == "card", 1)
            .otherwise(length(value) - length(stem))
        )
        middle = substring(
            value, prefix_length + 1, length(value) - prefix_length - suffix_length
        )
        is_hex = (kind == "secret") & value.rlike(r"^\p{XDigit}+$")

        def add_checksum_or_suffix(head: Column) -> Column:
            with_checksum = when(kind == "card", _append_luhn_check_digit(head)).when(
                kind == "iban", _set_iban_check_digits(head)
            )
            return with_checksum.otherwise(concat(head, right(value, suffix_length)))

        def generate(seed: Column) -> Column:
            head = concat(
                left(value, prefix_length), self._scrambled(middle, seed, is_hex)
            )
            return when(kind == "ip", self._address(value, seed)).otherwise(
                let(head, add_checksum_or_suffix)
            )

        return let(seed, generate)

    def _scrambled(self, text: Column, seed: Column, is_hex: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            def find_alphabet(alphabets: Mapping[str, str]) -> Column:
                matches = (
                    when(char.rlike(f"(?iu){char_class}"), alphabet)
                    for char_class, alphabet in alphabets.items()
                )
                return coalesce(*matches, char)

            def sample_char(alphabet: Column) -> Column:
                return _match_case(
                    char,
                    substring(
                        alphabet, _seeded_int(length(alphabet), seed, index) + 1, 1
                    ),
                )

            return let(
                when(is_hex, find_alphabet(_HEX_ALPHABETS)).otherwise(
                    find_alphabet(_ALPHABETS)
                ),
                sample_char,
            )

        last_alnum = regexp_extract(text, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
        return array_join(
            transform(
                split(concat(text, repeat(last_alnum, self._growth)), ""), replace_char
            ),
            "",
        )

    def _address(self, address: Column, seed: Column) -> Column:
        """Generate an IP address in the same format, falling back to the IPv6 documentation range once exhausted.

        IPv4 octets keep their digit count. An IPv6 address keeps its first group and its zeros,
        so that it can be abbreviated in the same ways as the original.
        """
        if self._growth:
            return concat_ws(
                ":",
                lit("2001:db8"),
                *(substring(seed, 1 + 4 * group, 4) for group in range(6)),
            )

        def replace_octet(octet: Column, index: Column) -> Column:
            min_value, n_values = (
                lit(by_length)[length(octet) - 1]
                for by_length in ([1, 10, 100], [9, 90, 155])
            )
            return (min_value + _seeded_int(n_values, seed, index)).cast("string")

        def replace_hex_digit(char: Column, index: Column) -> Column:
            replacement = substring(
                lit(_NONZERO_HEX),
                _seeded_int(lit(len(_NONZERO_HEX)), seed, index) + 1,
                1,
            )
            return when(
                (index >= 4) & lit(_NONZERO_HEX).contains(char), replacement
            ).otherwise(char)

        ipv4 = array_join(transform(split(address, r"\."), replace_octet), ".")
        ipv6 = array_join(transform(split(address, ""), replace_hex_digit), "")
        return when(address.contains(":"), ipv6).otherwise(ipv4)


def _append_luhn_check_digit(payload: Column) -> Column:
    return concat(
        payload, pmod(-luhn_sum(concat(payload, lit("0"))), lit(10)).cast("string")
    )


def _set_iban_check_digits(iban: Column) -> Column:
    check_digits = format_string(
        "%02d", 98 - iban_remainder(overlay(iban, lit("00"), 3))
    )
    return overlay(iban, check_digits, 3)


def _seeded_int(limit: Column, seed: Column, index: Column) -> Column:
    """Return a pseudorandom integer in ``[0, limit)`` determined by ``seed`` and ``index``."""
    return pmod(xxhash64(seed, index), limit).cast("int")


def _match_case(model: Column, text: Column) -> Column:
    return when(model != lower(model), upper(text)).otherwise(text)


def _format_surrogate() -> Column:
    """Build a mention's replacement by formatting the entity's ``surrogate`` to match the mention's ``body``."""
    body = col("body")
    surrogate = col("surrogate")

    def substitute_chars(char_class: str) -> Column:
        """Replace the body's characters that match ``char_class`` with those of the surrogate."""
        chars = regexp_extract_all(surrogate, lit(char_class), 0)
        return array_join(
            zip_with(
                split(body, char_class),
                chars,
                lambda segment, char: concat_ws("", segment, char),
            ),
            "",
        )

    nonzero_pattern = f"(?i)[{_NONZERO_HEX}]"
    has_same_zeros = regexp_replace(surrogate, nonzero_pattern, "x") == regexp_replace(
        "value", nonzero_pattern, "x"
    )
    address = when(has_same_zeros, substitute_chars(nonzero_pattern)).otherwise(
        surrogate
    )
    formatted = (
        when(surrogate.isNull(), body)
        .when(col("kind").isin(*_NUMERIC_KINDS), substitute_chars(r"[\dA-Z]"))
        .when(col("kind") == "ip", _match_case(body, address))
        .when(col("kind") == "secret", surrogate)
        .when(body == upper(body), upper(surrogate))
        .otherwise(
            array_join(zip_with(split(body, ""), split(surrogate, ""), _match_case), "")
        )
    )
    return concat("prefix", formatted)
