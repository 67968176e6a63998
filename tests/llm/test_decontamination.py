import random
import re
from collections import defaultdict

import pytest

from rainledger.llm import decontamination, joins, templates
from rainledger.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and buys {y} baskets of plums for {b}. If {b} hands two baskets "
    "back to {a}, how many baskets does {a} carry home along the {x} {unit} of road?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Alice", b="Bob", x="3", y="12", unit="miles"
)
PASSAGE = generate_text(1, 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, None),
    (4, "too short"),
    (None, generate_text(2, 30)),
]
BENCHMARK_ITEMS += [(5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15")]
BENCHMARK_ITEMS += [
    (6, "Nina has 9 pears. She eats 2 and gives her aunt 3 of them. Has she any left?")
]
BENCHMARK_ITEMS += [
    (7, "What is the capital of Australia?"),
    (8, "小明有5个苹果，吃了2个，还剩几个苹果？"),
]
BENCHMARK_ITEMS += [
    (9, "Find the mean of 4, 8, 15, 16, 23, 42, 7, 9, 11 and 30"),
    (10, "Compute 9, 4, 7, 1, 8, 2, 6, 3"),
]
BENCHMARK_ITEMS += [
    (
        11,
        "Tom buys 3 boxes of pencils at the corner shop and then gives away 3 pencils. How many are left?",
    )
]

QUESTION_WITH_OTHER_VALUES = QUESTION_TEMPLATE.format(
    a="Mary Ann", b="Zoë", x="1,250.5", y="seven", unit="km"
)
QUESTION_WITH_OTHER_ROLES = (
    "Carl walks 8 miles to the market and buys 40 baskets of plums for Dan. If Eve hands two baskets "
    "back to Fay, how many baskets does Gus carry home along the 9 hours of road?"
)
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, "literal")),
    "other case and spacing": (
        ORIGINAL_QUESTION.upper().replace(" ", " \n "),
        (1, "literal"),
    ),
    "other names, numbers and units": (QUESTION_WITH_OTHER_VALUES, (1, "template")),
    "two sets of values": (
        f"{QUESTION_WITH_OTHER_VALUES} {QUESTION_TEMPLATE.format(a='Ian', b='Jo', x=4, y=5, unit='feet')}",
        (1, "template"),
    ),
    "pronouns that follow the name": (
        "Omar has 14 pears. He eats 5 and gives his aunt 6 of them. Has he any left?",
        (6, "template"),
    ),
    "words put in": (
        QUESTION_WITH_OTHER_VALUES.replace("how many", "then just how many"),
        (1, "template"),
    ),
    "part of a passage": (" ".join(PASSAGE.split()[10:25]), (2, "literal")),
    "item without an id": (generate_text(2, 30), (None, "literal")),
    "inconsistent slots": (QUESTION_WITH_OTHER_ROLES, None),
    "a few shared words": (" ".join(PASSAGE.split()[10:19]), None),
    "any table of numbers": (" ".join(map(str, range(50, 90))), None),
    "item shorter than a window": ("too short", (4, "literal")),
    "six words": ("what is the capital of australia", (7, "literal")),
    "six words with another name": (
        "What is the capital of New Zealand?",
        (7, "template"),
    ),
    "unspaced script": ("老师问小明有5个苹果，吃了2个，还剩几个苹果呢", (8, "literal")),
    "unspaced script with other numbers": (
        "小明有12个苹果，吃了7个，还剩几个苹果？",
        (8, "template"),
    ),
    "another list of numbers": (
        "Find the mean of 1, 2, 3, 5, 8, 13, 21, 34, 55 and 89",
        (9, "template"),
    ),
    "one word and other numbers": (
        "Compute 10, 40, 70, 11, 80, 20, 60, 30",
        (10, "template"),
    ),
    "equal numbers that become different": (
        "Ada buys 5 boxes of pencils at the corner shop and then gives away 7 pencils. How many are left?",
        (11, "template"),
    ),
}
CONTAMINATED_ROWS = [
    (n, f"{generate_text(10 + n, 50)}. {text} {generate_text(40 + n, 50)}")
    for n, (text, _) in enumerate(CASES.values())
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (None, generate_text(3, 30)),
    (None, PASSAGE),
    (200, PASSAGE),
    (200, PASSAGE),
]
ROWS = [
    *CONTAMINATED_ROWS,
    *EDGE_CASE_ROWS,
    (300, f"{generate_text(4, 100_000)} {PASSAGE}"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.fixture(scope="module")
def flags(spark, benchmark):
    return flag_contaminated(documents(spark, ROWS), benchmark).collect()


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_injected_cases_get_expected_match(flags, number, case):
    (row,) = [row for row in flags if row.doc_id == number]
    assert ((row.item_id, row.match) if row.contaminated else None) == CASES[case][1]


def test_edge_case_rows_are_flagged_independently(flags):
    actual = [
        (row.doc_id, row.n_items)
        for row in flags
        if row.doc_id is None or row.doc_id >= 100
    ]
    clean_rows = [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS[:-3]]
    assert sorted_rows(actual) == sorted_rows(
        [*clean_rows, (None, 1), (200, 1), (200, 1), (300, 1)]
    )


def test_drop_contaminated_keeps_clean_rows_without_broadcast_join(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(joins, "LOOKUP_ROWS", 0)
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_ROWS), benchmark)
    assert sorted_rows(clean_df) == sorted_rows(documents(spark, EDGE_CASE_ROWS[:-3]))


def test_empty_inputs(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    flags = flag_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark.limit(0)
    ).collect()
    assert [row.contaminated for row in flags] == [False] * len(EDGE_CASE_ROWS)


def forms(text):
    """Return the literal and template tokens of plain English text, each paired with the lowercased source tokens."""
    raw_tokens = re.findall(r"[A-Za-z]+|[0-9]+", text)
    lower_tokens = [token.lower() for token in raw_tokens]

    def to_template_token(token):
        if token.isdigit() or token.lower() in templates.NUMBER_WORDS:
            return templates.NUMBER
        if token in templates.UNITS:
            return templates.UNIT
        return (
            templates.NAME
            if token.istitle() and token not in templates.SENTENCE_STARTERS
            else token.lower()
        )

    return {
        "literal": (lower_tokens, lower_tokens),
        "template": (list(map(to_template_token, raw_tokens)), lower_tokens),
    }


def brute_force_matches(item, doc):
    """Yield the matched token count, coverage and slot consistency of each qualifying match, trying every offset."""
    (item_tokens, item_values), (doc_tokens, doc_values), groups = item, doc, []
    for offset in range(-len(item_tokens), len(doc_tokens)):
        starts = [
            i
            for i in range(max(-offset, 0), len(item_tokens) - 7)
            if item_tokens[i : i + 8] == doc_tokens[i + offset :][:8]
        ]
        if any(
            sum(token[0] != "<" for token in item_tokens[i : i + 8]) >= 3
            for i in starts
        ):
            if not groups or offset - max(groups[-1]) >= 8:
                groups.append({})
            groups[-1][offset] = starts
    for group in groups:
        offsets_by_hits = sorted(
            group, key=lambda offset: (len(group[offset]), -offset)
        )
        aligned = {
            i + n: doc_values[i + n + offset]
            for offset in offsets_by_hits
            for i in group[offset]
            for n in range(8)
        }
        slots, bindings = [i for i in aligned if item_tokens[i][0] == "<"], defaultdict(
            set
        )
        for i in slots:
            bindings[item_tokens[i], item_values[i]].add(aligned[i])
        consistency = 1 - sum(len(values) - 1 for values in bindings.values()) / max(
            len(slots), 1
        )
        names_consistent = all(
            len(values) == 1
            for (kind, _), values in bindings.items()
            if kind == templates.NAME
        )
        long_enough = len(aligned) >= 13 or len(aligned) / len(item_tokens) >= 0.7
        if (
            long_enough
            and names_consistent
            and (len(aligned) == len(item_tokens) or consistency >= 0.9)
        ):
            yield len(aligned), len(aligned) / len(item_tokens), consistency


def test_random_variants_match_brute_force(spark):
    rng = random.Random(4)
    slot_values = {
        "{name}": ["Ann", "Bob", "Cleo"],
        "{number}": ["3", "40", "seven"],
        "{unit}": ["km", "hours"],
    }

    def generate_pattern():
        words = re.findall("[a-z]{4,}", generate_text(rng.random(), 60))[
            : rng.randint(8, 22)
        ]
        suffixes = [
            "",
            "",
            "",
            " {name}",
            " {number}",
            " {number} {unit}",
            " {number}" * 9,
        ]
        return " ".join(
            word + (rng.choice(suffixes) if n > 2 else "")
            for n, word in enumerate(words)
        ).split()

    def generate_variant(pattern, original):
        substitutions = {
            old: new
            for values in slot_values.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        resample_rate = rng.choice([0, 0, 0.3])
        edit_rate = rng.choice([0, 0, 0.05])
        resampled = (rng.choice(slot_values.get(token, [token])) for token in pattern)
        words = [
            other if rng.random() < resample_rate else substitutions.get(word, word)
            for word, other in zip(original, resampled)
        ]
        words = [
            rng.choice(["", f"{word} extra"]) if rng.random() < edit_rate else word
            for word in words
        ]
        return " , ".join(words[rng.choice([0, 0, 3, 9]) :])

    patterns = [generate_pattern() for _ in range(25)]
    originals = [
        [rng.choice(slot_values.get(token, [token])) for token in pattern]
        for pattern in patterns
    ]
    items = list(enumerate(map(" ".join, originals)))
    item_ids_per_doc = [rng.choices(range(len(items)), k=2) for _ in range(200)]
    texts = [
        " and so on ".join(
            generate_variant(patterns[n], originals[n]) for n in item_ids
        )
        for item_ids in item_ids_per_doc
    ]

    expected = []
    for doc_id, doc in enumerate(map(forms, texts)):
        for item_id, item in items:
            if matches := [
                (kind, *match)
                for kind in doc
                for match in brute_force_matches(forms(item)[kind], doc[kind])
            ]:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        *max(
                            matches,
                            key=lambda match: (match[2], match[0] == "literal", match),
                        ),
                    )
                )
    matches_df = find_benchmark_items(
        documents(spark, enumerate(texts)),
        table(spark, items, "item_id int, text string"),
    )
    assert sorted_rows(matches_df.drop("text_hash")) == sorted_rows(expected)
    assert 200 < len(expected) < 380 and {row[2] for row in expected} == {
        "literal",
        "template",
    }


def test_instruction_shared_by_all_items_does_not_cause_join_explosion(
    spark, monkeypatch
):
    original_fn = decontamination._occurrences
    hit_counts = []
    instruction = generate_text(7, 30)
    monkeypatch.setattr(
        decontamination,
        "_occurrences",
        lambda df, n: hit_counts.append(df.count()) or original_fn(df, n),
    )
    items = [
        (n, f"{instruction} {generate_text(100 + n, 9 + bool(n))}".lower())
        for n in range(500)
    ]
    docs_df = documents(
        spark,
        [*((n, f"{instruction} and more") for n in range(100)), (100, items[77][1])],
    )
    matches_df = find_benchmark_items(
        docs_df, table(spark, items, "item_id int, text string")
    ).select("doc_id", "item_id")
    assert sorted_rows(matches_df) == sorted_rows(
        [*((n, 0) for n in range(101)), (100, 77)]
    )
    assert hit_counts[0] < 101 * 60


def test_detects_passage_when_each_window_also_occurs_in_a_shorter_item(spark):
    rng = random.Random(5)
    vocabulary = sorted(set(re.findall("[a-z]{5,}", generate_text(6, 4000))))
    items, texts = [], []
    for length in (12, 15, 20, 30, 30, 40):
        words = rng.choices(vocabulary, k=length)
        padding = rng.choices(vocabulary, k=length - 9)
        items += [
            words,
            *(words[start : start + 8] + padding for start in range(length - 7)),
        ]
        texts += [
            words[start : start + size]
            for size in (8, 9, 11, 13)
            for start in range(length - size + 1)
        ]
    items, texts = (
        [" ".join(words) for words in word_lists] for word_lists in (items, texts)
    )

    item_forms, doc_forms = (
        [forms(text)["literal"] for text in corpus] for corpus in (items, texts)
    )
    expected = [
        any(
            any(brute_force_matches(item, doc))
            for item in item_forms
            if doc[0][7] in item[0]
        )
        for doc in doc_forms
    ]
    benchmark = table(spark, list(enumerate(items)), "item_id int, text string")
    flags_df = flag_contaminated(documents(spark, enumerate(texts)), benchmark).select(
        "doc_id", "contaminated"
    )
    assert sorted_rows(flags_df) == sorted_rows(list(enumerate(expected)))
    assert 50 < sum(expected) < len(texts) - 50


def test_shared_passage_is_checked_against_each_name_repetition_pattern(spark):
    passage = "yesterday {} lent a ladder and some paint to {} before the long rainy season began"
    items = [(1, f"{passage.format('Ann', 'Ann')} {generate_text(8, 20).lower()}")]
    items += [(2, f"{passage.format('Ann', 'Bob')} {generate_text(9, 30).lower()}")]
    docs_df = documents(spark, [(0, passage.format("Cleo", "Dan"))])
    matches_df = find_benchmark_items(
        docs_df, table(spark, items, "item_id int, text string")
    )
    assert sorted_rows(matches_df.select("item_id", "match")) == sorted_rows(
        [(2, "template")]
    )
