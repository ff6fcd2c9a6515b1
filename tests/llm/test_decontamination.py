"""Tests for benchmark decontamination. All questions are synthetic and come from no real benchmark."""

from __future__ import annotations

import random
from unittest.mock import patch

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    generate_text,
)
from tests.support import rows_of, collect_column
from wattshed.llm import decontamination
from wattshed.llm.corpus import read_benchmark, read_documents
from wattshed.llm.decontamination import decontaminate, find_leaks, flag_contaminated
from wattshed.llm.queries import benchmark_contamination
from wattshed.llm.templates import Lexicon
from wattshed.session import create_literal_df

TEMPLATE = (
    "{} walks {} {} to the market while {} rides {} {} to the harbour. "
    "If {} then turns back and {} rests, how many {} has {} walked in all?"
)
QUESTION = TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 7, "miles", "Alice", "Bob", "miles", "Alice"
)
GERMAN = "Welche Straße führt über den großen Fluß, wenn die alte Brücke gesperrt ist und keine Fähre fährt?"
ITEMS = [
    QUESTION,
    GERMAN,
    "why is the night sky dark",
    "yes or no",
    "1 1 2 3 5 8 13 21 34 55 89 144 233 377",
    None,
    "",
]


def make_benchmark(spark, items=ITEMS):
    return create_literal_df(spark, enumerate(items), "item_id long, text string")


def test_flags_only_verbatim_and_reparameterised_leaks(spark):
    cases = {
        QUESTION: [(0, False)],
        QUESTION.upper().replace(" ", " \n"): [(0, False)],
        f"Exercise {QUESTION}": [(0, False)],
        QUESTION.lower().replace(",", "").replace(".", ""): [(0, False)],
        " ".join(QUESTION.split()[3:18]): [(0, False)],
        TEMPLATE.format(
            "Émile", "3.5", "km", "Zoe", "nine", "km", "Émile", "Zoe", "km", "Émile"
        ): [(0, True)],
        TEMPLATE.format(
            "Carol", 3, "km", "Dave", 9, "hours", "Dave", "Erin", "kg", "Dave"
        ): [],
        TEMPLATE.format(
            "Carol", 3, "km", "Carol", 9, "km", "Carol", "Carol", "km", "Carol"
        ): [],
        TEMPLATE.format(5, "Carol", "km", 6, "Dave", "km", 5, 6, "km", 5): [],
        " ".join(QUESTION.split()[:9]): [],
        f"{GERMAN.upper()} “Why is the night sky dark?”": [(1, False), (2, False)],
        "why is the night sky": [],
        "yes or no": [],
        ITEMS[4]: [(4, False)],
        " ".join(map(str, range(100, 140))): [],
    }
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 50)} {passage} {generate_text(rng, 50)}"
        for passage in cases
    ]
    actual = collect_by_id(
        flag_contaminated(make_corpus(spark, texts), make_benchmark(spark))
    )
    for doc_id, (passage, expected_leaks) in enumerate(cases.items()):
        assert [
            (leak.item_id, leak.reparameterised) for leak in actual[doc_id].leaks
        ] == expected_leaks, passage
        assert actual[doc_id].contaminated == bool(expected_leaks)


def test_matches_substituted_values_with_different_word_counts(spark):
    mary = "Mary Ann Lee"
    paul = "Jean-Paul"
    ann = "Ann Mary Lee"
    longer = TEMPLATE.format(
        mary, "twenty-five", "km", paul, "3/4", "km", mary, paul, "km", mary
    )
    inconsistent = TEMPLATE.format(
        mary, "two hundred", "km", paul, "3/4", "km", ann, paul, "km", mary
    )
    texts = [longer, inconsistent, QUESTION, "Zoe", f" {longer}", f"Exercise\n{longer}"]

    def collect_leaks(item: str) -> dict:
        leaks_df = find_leaks(
            make_corpus(spark, texts).coalesce(1), make_benchmark(spark, [item])
        )
        return {
            doc_id: (leak.coverage, leak.reparameterised)
            for doc_id, leak in collect_by_id(leaks_df).items()
        }

    assert collect_leaks(QUESTION) == {
        0: (1, True),
        2: (1, False),
        4: (1, True),
        5: (1, True),
    }
    assert collect_leaks(longer)[2] == (1, True)


def test_detects_reparameterised_questions_that_are_mostly_values(spark):
    race = "{} drives {} miles in {} hours and {} drives {} miles in {} hours. Who is faster?"
    weights = "Alice has {} kg, Bob has {} {} and Carol has {} kg. How many kg in all?"
    items = [race.format("Tom", 60, 2, "Ann", 90, 3), weights.format(3, 5, "kg", 7)]
    texts = [
        race.format("Tom", 80, 4, "Ann", 70, 5),
        race.format("Mary Lee", 80, 4, "Paul", "seventy-five", 5),
        weights.format(4, 6, "kg", 9),
        race.format("Tom", 80, 4, "Tom", 70, 5),
        weights.format(4, 6, "miles", 9),
    ]
    leaks_df = find_leaks(make_corpus(spark, texts), make_benchmark(spark, items))
    expected = [(0, 0, 1, True), (1, 0, 1, True), (2, 1, 1, True)]
    assert (
        rows_of(leaks_df, "doc_id", "item_id", "coverage", "reparameterised")
        == expected
    )


def number_sequence(start: int, count: int = 20) -> str:
    return ", ".join(map(str, range(start, start + count)))


def test_substituted_value_list_matches_only_next_to_question_text(spark):
    questions = ["What is the median of {}?", "{}: which is largest?", "Compute {}"]
    texts = [question.format(number_sequence(50)) for question in questions]
    texts += [
        number_sequence(500, 200),
        f"a table of {number_sequence(500, 200)}",
        number_sequence(103, 13),
    ]
    items = [
        question.format(number_sequence(100 * n))
        for n, question in enumerate(questions)
    ]
    leaks_df = find_leaks(make_corpus(spark, texts), make_benchmark(spark, items))
    expected = [(0, 0, 25, True), (1, 1, 23, True), (2, 2, 21, True), (5, 1, 13, False)]
    assert (
        rows_of(leaks_df, "doc_id", "item_id", "matched_words", "reparameterised")
        == expected
    )


def test_substituted_value_list_matches_after_common_prefix(spark):
    items = [
        f"find the median of {number_sequence(n, 10)} for group{n}" for n in range(30)
    ]
    docs = make_corpus(
        spark,
        [f"find the median of {number_sequence(500, 10)}", number_sequence(500, 200)],
    )
    leaks_df = find_leaks(docs, make_benchmark(spark, items))
    assert rows_of(leaks_df, "doc_id", "item_id", "matched_words") == [
        (0, n, 14) for n in range(30)
    ]


def test_custom_lexicon_supports_non_english_numbers_and_units(spark):
    template = "un train parcourt {} {} en {} heures, quelle est donc sa vitesse?"
    docs = make_corpus(spark, [template.format("quatre-vingt", "lieues", "trois")])
    items = make_benchmark(spark, [template.format("cent", "kilomètres", "deux")])
    french = Lexicon(
        numbers=["deux", "trois", "quatre", "vingt", "cent"],
        units=["kilomètres", "lieues"],
    )
    assert collect_column(
        find_leaks(docs, items, lexicon=french), "reparameterised"
    ) == [True]
    assert find_leaks(docs, items, lexicon=Lexicon()).collect() == []


def test_shared_instruction_does_not_cause_join_explosion(spark):
    instruction = "read the passage below and then pick the one best answer"
    items = [
        f"{instruction} " + " ".join(f"topic{item}word{word}" for word in range(9))
        for item in range(60)
    ]
    at_threshold, below_threshold = (
        " ".join(items[7].split()[:count]) for count in (13, 12)
    )
    docs = make_corpus(
        spark, [items[3], at_threshold, below_threshold, *[instruction] * 200]
    )
    with patch.object(
        decontamination, "_matched_words", wraps=decontamination._matched_words
    ) as matched_words_spy:
        leaks_df = find_leaks(docs, make_benchmark(spark, items))
    assert rows_of(leaks_df, "doc_id", "item_id", "matched_words") == [
        (0, 3, 20),
        (1, 7, 13),
    ]
    (hits,) = matched_words_spy.call_args.args
    assert set(rows_of(hits, "doc_id", "item_id")) == {(0, 3), (1, 7), (2, 7)}


def test_keeps_edge_case_rows_and_drops_long_document_with_trailing_leak(spark):
    question_halves = ["why is the night", "sky dark"]
    texts = [
        generate_text(random.Random(1), 200_000) + " " + QUESTION,
        *[QUESTION] * 99,
        *question_halves,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_edge_case_corpus(spark, texts)
    clean_df = decontaminate(docs, make_benchmark(spark).union(make_benchmark(spark)))
    assert clean_df.dtypes == docs.dtypes and collect_column(
        clean_df, "doc_id"
    ) == list(range(100, len(texts)))


def test_handles_empty_tables_and_texts_without_words(spark):
    assert (
        find_leaks(make_corpus(spark, [None, "", "?"]), make_benchmark(spark)).collect()
        == []
    )
    assert (
        flag_contaminated(make_corpus(spark, []), make_benchmark(spark)).collect() == []
    )
    assert collect_column(
        flag_contaminated(make_corpus(spark, [QUESTION]), make_benchmark(spark, [])),
        "contaminated",
    ) == [False]


def test_report_lists_benchmark_items_in_each_document(spark, medium_data):
    items = [
        (item.item_id, item.text.casefold())
        for item in read_benchmark(spark, medium_data).collect()
    ]
    texts = {
        doc_id: row.text.casefold()
        for doc_id, row in collect_by_id(read_documents(spark, medium_data)).items()
    }
    expected = {
        doc_id: ",".join(str(item_id) for item_id, item in items if item in text)
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(benchmark_contamination(spark, medium_data))
    assert (
        any(expected.values())
        and {doc_id: row["items"] for doc_id, row in actual.items()} == expected
    )
