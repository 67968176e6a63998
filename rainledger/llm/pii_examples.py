"""Synthetic training data for the PII span model, for corpora that have no labeled spans of their own.

Every value is randomly generated from a template, so no real personal data is used.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm.columns import literal_dataframe
from rainledger.llm.pii_candidates import (
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    TITLES,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Each placeholder in a template is replaced by one random character from its set.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "!": "2345678",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Templates for the common formats of each kind of PII.
FORMATS = {
    "email": [
        "?????.????@??????.com",
        "????##@????.co.uk",
        "?????? [at] ????? [dot] org",
        "????.???(at)??????.de",
    ],
    "ip": [
        "1##.##.#.1##",
        "!#.1##.!#.#",
        "2&&&:&&&&:&&&:&&&&:&&:&&&&:&&&&:&&&&",
        "2&&&:&&&::&&&&:&",
    ],
    "card": [
        "4" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
        "5###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "+1 (!##) ###-####",
        "+!# ## #### ####",
        "(!##) ###-####",
        "!##-###-####",
        "!##.###.####",
        "0! ## ## ## ##",
        "0!# ########",
        "0!## ### ####",
        "!## ### ###",
        "!#########",
        "0!##/#######",
    ],
    "ssn": ["!##-!#-####", "1##-!#-####", "!## !# ####", "!##!#####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR" + "#" * 25,
        "GB## ^^^^ #### #### #### ##",
        "NL##^^^^##########",
    ],
    "secret": [
        "&" * 39 + "#",
        "&" * 31 + "#",
        "#" + "*" * 23,
        "??_????_#" + "*" * 23,
        "^^^^#^^^#^^#^^^^#^^^",
        "#" + "*" * 42 + "=",
    ],
    "address": [
        "!# ^????? Street",
        "!### ^???? ^??? Ave",
        "! ^?? Road",
        "^?????straße !#",
        "^???weg !?",
        "!# rue de la ^????",
        "!, avenue ^????? ^???",
        "Calle ^????, !",
        "avenida de ^?????? !##",
    ],
}

# Kinds that are PII only in context, mapped to (value templates, PII prefixes, non-PII prefixes).
CONTEXT_DEPENDENT_FORMATS = {
    "name": (
        ["^??", "^??????", "^??? ^?????", "^????? ^???-^????", "^???? ^?? ^???????"],
        [
            *TITLES.split(),
            "Mr.",
            "Dr.",
            "Sra.",
            "my name is",
            "Name:",
            "Patient name:",
            "Nom :",
            "Nombre:",
        ],
        [
            "Product name:",
            "file name:",
            "the company name is",
            "^???? name:",
            "the ????? name is",
        ],
    ),
    "birthdate": (
        [
            "19##-0!-1#",
            "1#.0!.19##",
            "0!/2#/20##",
            "! ^???? 19##",
            "^?????? 1#, 19##",
            "2# de ????? de 20##",
        ],
        [
            "born",
            "was born on",
            "Date of birth:",
            "DOB",
            "geboren am",
            "née le",
            "fecha de nacimiento:",
        ],
        ["on", "since", "Date:", "due", "am", "le", "el", "order date:", "published:"],
    ),
}

# Numbers and codes that resemble PII but are not.
HARD_NEGATIVE_FORMATS = [
    *("#" * num_digits for num_digits in (2, 4, 6, 9, 10, 13, 16, 18)),
    "####-####-####-####",
    "###-#######-#######",
    "20##-0!-1#",
    "1#.0!.20##",
    "0!/1#/19##",
    "19##-20##",
    "! ### ###",
    "!## ### ###",
    "!##.##",
    "## ## ## ## ## ##",
    "978-#-###-#####-#",
    "1#.#.!####.!##",
    "1#:!#:0#",
    "^^##^^^^########",
    "^^####################",
    "&" * 32,
    "&" * 40,
    "&" * 64,
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "????/?????/20##/????",
    "??????_?????_???_#",
]

# (kind, template) pairs for values that can directly follow another value. The kind is None for non-PII.
_ADJACENT_VALUE_FORMATS = [
    ("ip", "1##.1##.!#.1##"),
    ("card", "4" + "#" * 15),
    ("card", "5### #### #### ####"),
    ("phone", "!##-###-####"),
    ("phone", "+!# ## #### ####"),
    (None, "#" * 16),
    (None, "20##-0!-1#"),
    (None, "1#:!#"),
    (None, "!#####"),
]

# Neutral words that carry no signal about the value that follows.
_FILLER_WORDS = "the a of and to in is was for with see here then our der und mit le de et pour el la con por".split()
_KEYWORD_SEPARATORS = [
    " ",
    " ",
    ": ",
    " is ",
    " = ",
    "=",
    ' = "',
    '": "',
    " no. ",
    " number ",
]
_VALUE_SUFFIXES = [" ", " ", ". ", ", ", "\n", "! ", "; ", " 12/29 "]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate sentences (``text``) with ground-truth ``spans``. About half contain PII, the rest hard negatives."""
    return literal_dataframe(spark, generate_example_rows(count, seed), EXAMPLE_SCHEMA)


def generate_example_rows(count: int, seed: int) -> Iterator[tuple[str, list[dict]]]:
    """Yield (text, spans) rows with one value each, sometimes directly followed by a second, as in a table row."""
    rng = random.Random(seed)
    for _ in range(count):
        prefix, kind, value = (
            _sample_context_dependent_example(rng)
            if rng.random() < 0.2
            else _sample_formatted_example(rng)
        )
        segments = [
            (
                "".join(
                    f"{word} "
                    for word in rng.choices(_FILLER_WORDS, k=rng.randrange(5))
                )
                + prefix,
                kind,
                value,
            )
        ]
        if not prefix.endswith('"') and rng.random() < 0.15:
            kind, template = rng.choice(_ADJACENT_VALUE_FORMATS)
            segments.append((" ", kind, _generate_value(rng, kind, template)))
        text, spans = "", []
        for leading_text, kind, value in segments:
            text += leading_text + value
            spans += (
                [{"kind": kind, "start": len(text) - len(value), "end": len(text)}]
                if kind
                else []
            )
        yield text + '"' * prefix.endswith('"') + rng.choice(
            _VALUE_SUFFIXES
        ) + " ".join(rng.choices(_FILLER_WORDS, k=2)), spans


def _sample_formatted_example(rng: random.Random) -> tuple[str, str | None, str]:
    """Sample a (prefix, kind, value) tuple. The prefix has a matching keyword, no keyword or a misleading one."""
    kind = rng.choice(list(FORMATS)) if rng.random() < 0.5 else None
    pii_keywords = " ".join(CONTEXT_KEYWORDS[pii_kind] for pii_kind in FORMATS)
    matching, misleading = (
        (CONTEXT_KEYWORDS[kind], NEGATIVE_CONTEXT_KEYWORDS)
        if kind
        else (NEGATIVE_CONTEXT_KEYWORDS, pii_keywords)
    )
    prefix = ""
    if keywords := rng.choices(
        [matching, "", misleading], [70, 28, 2] if kind else [40, 56, 4]
    )[0]:
        prefix = rng.choice([str.lower, str.title, str.upper])(
            rng.choice(keywords.split())
        ) + rng.choice(_KEYWORD_SEPARATORS)
    return (
        prefix,
        kind,
        _generate_value(
            rng, kind, rng.choice(FORMATS.get(kind, HARD_NEGATIVE_FORMATS))
        ),
    )


def _sample_context_dependent_example(
    rng: random.Random,
) -> tuple[str, str | None, str]:
    kind = rng.choice(list(CONTEXT_DEPENDENT_FORMATS))
    is_pii = rng.random() < 0.5
    templates, pii_prefixes, non_pii_prefixes = CONTEXT_DEPENDENT_FORMATS[kind]
    prefix = _generate_value(
        rng, None, rng.choice(pii_prefixes if is_pii else non_pii_prefixes)
    )
    return (
        f"{prefix} ",
        kind if is_pii else None,
        _generate_value(rng, kind, rng.choice(templates)),
    )


def _generate_value(rng: random.Random, kind: str | None, template: str) -> str:
    return _with_check_digits(
        kind,
        "".join(rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in template),
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        checksum = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[::2]
        )
        return f"{value[:-1]}{-checksum % 10}"
    if kind == "iban":
        numeric_iban = "".join(
            str(int(char, 36)) for char in f"{value[4:]}{value[:2]}00".replace(" ", "")
        )
        return f"{value[:2]}{98 - int(numeric_iban) % 97:02d}{value[4:]}"
    return value
