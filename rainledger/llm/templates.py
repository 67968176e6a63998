"""Convert text to template tokens, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, transform, when, zip_with

from rainledger.llm.columns import find_all

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, area, mass, volume, time, speed, temperature, data, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles acre acres hectare hectares
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    sec seconds min minute minutes hr hrs hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit kb mb gb tb
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent
""".split()

# English pronouns that may change when a name is substituted. They share a placeholder but are not slots.
PRONOUNS = "he she him her his hers himself herself".split()

# Common sentence-initial English words, which are not treated as names despite being capitalized.
SENTENCE_STARTERS = """
    A After All Also An And Are As At Before But By Calculate Can Compute Did Do Does During Each Every
    Find For From Given He Her His How I If In Is It Its Let My Now Of On Or Our She Since So Suppose
    That The Their Then There These They This To Was We What When Where Which While Who Why Will With You
""".split()

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"

_PLAIN_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}++(?:[.,/:]\p{N}++)*+|[\p{Sc}%]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_NON_NAME_PATTERN = "|".join([*SENTENCE_STARTERS, *map(str.capitalize, NUMBER_WORDS)])
_NAME_PART_PATTERN = rf"(?=\p{{Lu}})(?!(?:{_NON_NAME_PATTERN})(?![\p{{L}}\p{{M}}])){_CAPITALISED_WORD_PATTERN}"
_NAME_PATTERN = rf"{_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN})*+"


def segment_unspaced_scripts(text: Column) -> Column:
    """Make each character of an unspaced script, with its marks, a word of its own."""
    may_need_segmentation = text.rlike(r"[^\x00-\u0DFF]")
    return when(
        may_need_segmentation,
        regexp_replace(text, rf"{_UNSPACED_SCRIPT_PATTERN}\p{{M}}*+", " $0 "),
    ).otherwise(text)


def tokenize_plain(text: Column) -> Column:
    """Split text into lowercase words, numbers and unit symbols, dropping punctuation and whitespace."""
    return find_all(lower(text), _PLAIN_TOKEN_PATTERN)


def tokenize_for_slots(text: Column) -> Column:
    """Tokenize like :func:`tokenize_plain`, but preserve case and keep each multi-word name as one token."""
    return find_all(
        text, rf"[a-z][\p{{L}}\p{{M}}]*|{_NAME_PATTERN}|{_PLAIN_TOKEN_PATTERN}"
    )


def build_template(tokens: Column) -> Column:
    """Replace numbers, units, names and pronouns with placeholders, and lowercase all other tokens.

    ``tokens`` is the output of :func:`tokenize_for_slots`.
    """

    def to_template_token(token: Column, lower_token: Column) -> Column:
        keyword_placeholder = (
            when(lower_token.isin(UNITS), UNIT)
            .when(lower_token.isin(PRONOUNS), PRONOUN)
            .otherwise(NUMBER)
        )
        return (
            when(
                lower_token.isin(*UNITS, *PRONOUNS, *NUMBER_WORDS), keyword_placeholder
            )
            .when((token >= "0") & (token < ":"), NUMBER)
            .when((token != lower_token) & token.rlike(f"^{_NAME_PART_PATTERN}"), NAME)
            .otherwise(lower_token)
        )

    return zip_with(
        tokens, transform(tokens, lambda token: lower(token)), to_template_token
    )


def is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)
