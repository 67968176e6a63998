"""Candidate span generation for PII detection, with format and context features for each span.

Every regex runs in linear time and constant stack space, even on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from rainledger.llm.columns import find_all, let, running

CONTEXT_CHARS = 32

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address", "birthdate")

# Honorifics that precede a person's name.
TITLES = "Mr Mrs Ms Dr Prof Herr Herrn Frau Monsieur Madame Mme Señor Señora Sr Sra"

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo",
    "ip": "ip host client server address login",
    "card": "card visa mastercard amex credit kreditkarte carte tarjeta",
    "phone": "phone tel call mobile fax cell telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "token key apikey secret password bearer auth passwort contraseña",
    "name": f"{TITLES} my his her first last full patient customer applicant guest contact employee student owner",
    "address": "address lives living home resides deliver anschrift wohnt adresse habite dirección vive",
    "birthdate": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
}

# Keywords that typically precede non-PII numbers, codes and names.
NEGATIVE_CONTEXT_KEYWORDS = """
    order invoice tracking serial part item sku isbn reference ticket version release build commit checksum
    hash sha md5 total price date timestamp bestellung rechnung commande facture pedido factura
    product file company brand project
"""


def _count_digits(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = aggregate(
        transform(reverse(find_all(value, "[0-9]")), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return _count_digits(value).between(14, 19) & (checksum % 10 == 0)


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    num_groups, num_double_colons = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return ((num_groups == 8) & (num_double_colons == 0)) | (
        (num_groups < 8) & (num_double_colons == 1)
    )


def _is_iban(value: Column) -> Column:
    """Validate the mod-97 checksum: move the first four characters to the end, map letters to 10-35, and expect 1."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(find_all(rotated, "[A-Z0-9]"), lit(0), update_remainder) == 1


def _is_phone(value: Column) -> Column:
    return _count_digits(value).between(10, 15)


def _is_ssn(value: Column) -> Column:
    return value.rlike("^(?!000|666|9)...[ -]?+(?!00)..[ -]?+(?!0000)")


def _always_valid(value: Column) -> Column:
    return lit(True)


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost matches of ``pattern``, in texts that match the ``trigger`` prefilter."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] = _always_valid


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"[\[({](?:at|AT)[\])}]"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"
_INTERNATIONAL_PHONE = r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}"
_NUMBER_END = "(?![0-9]|[.:/-][0-9])"
_FOUR_DIGITS = "[0-9](?<![0-9]{2})[0-9]{3}"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_NAME_PREFIX = (
    rf"(?:{'|'.join(TITLES.split())})\.?|[Nn]ame(?::| is)|[Nn]om ?:|[Nn]ombre:"
)
_NAME = rf"\p{{Lu}}(?=\p{{Ll}})(?<=(?<!\p{{L}})(?:{_NAME_PREFIX}) .)\p{{Ll}}{{1,24}}+(?:[ -]{_CAPITALIZED_WORD}){{0,2}}+"
_NOT_AFTER_TITLE = rf"(?<!(?<!\p{{L}})(?:{'|'.join(TITLES.split())}))"
_YEAR = "(?:19|20)[0-9]{2}"

# Street and house number formats in English, French, German and Spanish.
_ADDRESS_PATTERNS = (
    rf"[0-9]{{1,5}}+ (?:{_CAPITALIZED_WORD} ){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd)",
    rf"[0-9]{{1,4}}+,? (?:rue|avenue|boulevard|chemin) (?:de la |des? |du )?{_CAPITALIZED_WORD}(?:[ -]{_CAPITALIZED_WORD})?+",
    r"\p{Lu}\p{Ll}{1,24}(?:straße|strasse|str\.|weg|gasse|platz|allee| Straße) [0-9]{1,4}+[a-z]?",
    rf"(?:[Cc]alle|[Aa]venida|[Pp]laza) (?:de la |del? )?{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD})?+,? [0-9]{{1,4}}+",
)
_DATE_PATTERNS = (
    f"{_YEAR}-[01][0-9]-[0-3][0-9]",
    f"[0-3]?[0-9][./][0-3]?[0-9][./]{_YEAR}",
    rf"[0-3]?[0-9]\.? (?:de )?\p{{L}}{{3,10}}+ (?:de )?{_YEAR}",
    f"{_CAPITALIZED_WORD} [0-3]?[0-9], {_YEAR}",
)

# Matches from these generators that pass validation always count as PII, regardless of the model's score.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4
    ),
    CandidateGenerator("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
GENERATORS = (
    *BASE_GENERATORS,
    CandidateGenerator(
        "email",
        _OBFUSCATED_AT,
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?{_OBFUSCATED_AT} ?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        ":",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
        _is_ipv6,
    ),
    CandidateGenerator(
        "card", "[0-9]", _FOUR_DIGITS + "(?:[ .-]?[0-9]{4}){3}(?![0-9])", _is_card
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"[(0-9](?<![0-9].)[0-9]{1,11}+\)?(?:[ ./-][0-9]{2,8}+){0,4}+(?![0-9])",
        _is_phone,
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        "[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        _is_ssn,
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{0,2}[0-9])?",
        _is_iban,
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
    ),
    CandidateGenerator("name", _NAME, _NAME + _NOT_AFTER_TITLE),
    CandidateGenerator(
        "address",
        "[0-9]",
        rf"(?<![\p{{L}}0-9])(?:{'|'.join(_ADDRESS_PATTERNS)})(?![\p{{L}}0-9])",
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9]",
        rf"(?<![\p{{L}}0-9])(?:{'|'.join(_DATE_PATTERNS)})(?![0-9])",
    ),
    # In lists and table rows, the greedy patterns above consume the next number too. These can start or end mid-run.
    CandidateGenerator("phone", "[0-9]", f"{_INTERNATIONAL_PHONE}{_NUMBER_END}"),
    CandidateGenerator("phone", "[0-9]", f"{_INTERNATIONAL_PHONE}?{_NUMBER_END}"),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}" + _NUMBER_END,
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        _FOUR_DIGITS + "(?:[ .-][0-9]{4}){3}(?![0-9]|[ .-][0-9]{4})",
        _is_card,
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        "3(?<![0-9]3)[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}(?![0-9])",
        _is_card,
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators as an array of structs. Spans may overlap.

    Each has a ``kind``, ``start`` and ``end`` as zero-based code point offsets, the matched ``value``, the
    context ``before`` and ``after`` it, a ``valid`` flag from its generator's check, and a ``base`` flag.
    """

    def match_if_triggered(trigger: str) -> Column:
        matches = (
            _extract_matches(text, generator)
            for generator in GENERATORS
            if generator.trigger == trigger
        )
        return when(text.rlike(trigger), array(*matches))

    matches_by_trigger = array(
        *map(
            match_if_triggered,
            dict.fromkeys(generator.trigger for generator in GENERATORS),
        )
    )
    return flatten(
        transform(
            array_compact(flatten(array_compact(matches_by_trigger))), _matches_to_spans
        )
    )


def _extract_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a struct of a generator's matches and the text around them, or null if there are no matches."""

    def build_match_struct(values: Column) -> Column:
        fields = {
            "kind": lit(generator.kind),
            "base": lit(generator in BASE_GENERATORS),
            "found": values,
            "valid": transform(values, generator.check),
            "gaps": split(text, generator.pattern),
        }
        return when(
            size(values) > 0,
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    return let(find_all(text, generator.pattern), build_match_struct)


def _matches_to_spans(matches: Column) -> Column:
    def build_spans(end_offsets: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            return struct(
                matches.kind.alias("kind"),
                (end_offsets[i] - length(value)).alias("start"),
                end_offsets[i].alias("end"),
                value.alias("value"),
                right(matches.gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(matches.gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                matches.valid[i].alias("valid"),
                (matches.base & matches.valid[i]).alias("base"),
            )

        return transform(matches.found, build_span)

    segment_lengths = transform(
        matches.found, lambda value, i: length(matches.gaps[i]) + length(value)
    )
    return let(running(segment_lengths, add), build_spans)


def features(span: Column) -> Column:
    """Return the model's feature vector for a span from :func:`find_candidates`."""

    def is_preceded_by(keywords: str) -> Column:
        return span.before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"
        )

    has_kind_keyword = reduce(
        Column.__or__,
        (
            (span.kind == kind) & is_preceded_by(keywords)
            for kind, keywords in CONTEXT_KEYWORDS.items()
        ),
    )
    count_patterns = (
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        "[g-zG-Z]",
        " ",
        r"\.",
        "-",
        "[(/_]",
        "[A-Za-z0-9]+",
    )
    format_features = [
        *(span.kind == kind for kind in KINDS),
        span.valid,
        span.base,
        length(span.value),
        F.ascii(span.value),
        length(regexp_extract(span.value, "[A-Za-z0-9]+", 0)),
        length(regexp_extract(reverse(span.value), "[A-Za-z0-9]+", 0)),
        *(regexp_count(span.value, lit(pattern)) for pattern in count_patterns),
    ]
    context_features = [
        has_kind_keyword,
        is_preceded_by(NEGATIVE_CONTEXT_KEYWORDS),
        span.before.rlike(r"\p{L} name(?::| is) \z"),
        span.before.rlike(r"""[=:] ?["']?\z"""),
        span.before.rlike(r"(?:[\w+/#$€£]|\w[.,-]|[0-9)] )\z"),
        span.after.rlike(r"^(?:[\w%]|[.,:/-]\w)"),
        span.after.rlike("^ [0-9]"),
    ]
    return array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )
