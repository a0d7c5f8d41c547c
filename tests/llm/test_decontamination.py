import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from termloom.llm import decontamination, queries
from termloom.llm.benchmark_index import MatchConfig, index_benchmark
from termloom.llm.decontamination import find_contamination, drop_contaminated
from termloom.llm.documents import with_doc_key
from termloom.llm.templates import (
    to_spaced_tokens,
    to_template,
    extract_template_values,
)
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} drives {n} to visit {b}, who pays {pay} for the fuel. On the way back {c} takes the long "
    "road past the house of {d}. How far does {e} drive in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Ada", b="Bo", c="Ada", d="Bo", e="Ada", n="12 km", pay="$3.50"
)
REWORDED_QUESTION = QUESTION_TEMPLATE.format(
    a="Zoë", b="Li", c="Zoë", d="Li", e="Zoë", n="1,200 miles", pay="€7"
)
MISMATCHED_NAMES_QUESTION = QUESTION_TEMPLATE.format(
    a="Cy", b="Di", c="Ed", d="Flo", e="Gus", n="5 km", pay="$1"
)
SHORT_QUESTION = "which river is the longest one"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "why not"),
    (4, None),
]
BENCHMARK_ITEMS += [(None, ""), (5, SHORT_QUESTION)]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return add_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def test_replaces_values_with_typed_placeholders(spark):
    texts = [
        "Zoë's 3.5-kg bag: $1,000 (20%) in 2 hours, 9 km per hour. A m NASA",
        "1." * 50_000,
    ]
    texts_df = make_df(spark, [(text,) for text in texts], "text string")
    sentence, digits = texts_df.select(
        to_template(to_spaced_tokens("text")),
        extract_template_values(to_spaced_tokens("text")),
    ).collect()
    assert " ".join(sentence[0]) == (
        "<name> s <number> <unit> bag <unit> <number> <number> <unit> in <number> <unit> <number> "
        "<unit> per <unit> a m nasa"
    )
    assert " ".join(sentence[1]) == (
        "zoë s 3.5 kg bag $ 1,000 20 % in 2 hours 9 km per hour a m nasa"
    )
    assert digits[0] == ["<number>"]


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_flags_only_contaminated_documents(spark, request, plan):
    request.getfixturevalue(plan)
    contaminated_texts = [
        f"{generate_text(1, 60_000)}\n{ORIGINAL_QUESTION} {generate_text(2, 9)}",
        REWORDED_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "!! "),
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.replace("the way", "the windy way"),
        f"I wonder: {SHORT_QUESTION}? {ORIGINAL_QUESTION}",
        SHORT_QUESTION,
        "why not",
    ]
    clean_texts = [
        MISMATCHED_NAMES_QUESTION,
        ORIGINAL_QUESTION[:48],
        "why nothing",
        generate_text(3, 200),
        "1 2 3 4 5 6 7 8 9",
        "",
        None,
    ]
    results = collect_by_id(
        find_contamination(
            documents(spark, enumerate(contaminated_texts + clean_texts)),
            make_benchmark_df(spark),
        )
    )
    assert [n for n in sorted(results) if results[n].contaminated] == list(
        range(len(contaminated_texts))
    )
    assert results[0][1:] == (True, 1, 1, 1.0, False)
    assert results[1][1:] == (True, 1, 1, 1.0, True)
    assert (results[5].n_items, results[6].item_id) == (3, 2)
    assert results[len(contaminated_texts)][1:] == (False, 0, None, 0.0, False)


def test_reports_full_coverage_at_any_offset(spark):
    texts = [
        f"{'a ' * n}{item}{' z' * (n // 3)}"
        for n in range(9)
        for item in (ORIGINAL_QUESTION, SHORT_QUESTION)
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark)
    )
    assert [row.coverage for row in result_df.collect()] == [1.0] * 18


def test_item_with_mostly_placeholders_requires_exact_values(spark):
    template = "Add 4, 27, 3.5, 18, {} and 91, Ada. Go. Now."
    docs_df = documents(spark, [(n, f"Well. {template.format(n)}") for n in (1, 250)])
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, template.format(250))])
    )
    assert dict(result_df.select("doc_id", "contaminated").collect()) == {
        1: False,
        250: True,
    }


def test_collapses_multiword_names_but_not_titles_into_one_placeholder(spark):
    texts = ["Mary Ann Lee met Bo, Li Wei and The Man Who Knew More", "Word " * 50_000]
    texts_df = make_df(spark, [(text,) for text in texts], "text string")
    sentence, title = texts_df.select(
        to_template(to_spaced_tokens("text")),
        extract_template_values(to_spaced_tokens("text")),
    ).collect()
    assert " ".join(sentence[0]) == "<name> met <name> <name> and the man who knew more"
    assert " ".join(sentence[1]) == "maryannlee met bo liwei and the man who knew more"
    assert title[0] == title[1] == ["word"] * 50_000


def test_detects_contamination_with_multiword_names_or_title_case(spark):
    template = "{a} lends {b} a red kite and {b} gives {a} a blue ball so {a} owes {b} nothing at all"
    title_case_question = "Which Painter Made The Oldest Known Portrait"
    items = [
        (1, template.format(a="Ada", b="Bo")),
        (2, ORIGINAL_QUESTION),
        (3, title_case_question),
    ]
    texts = [
        template.format(a="Mary Ann Lee", b="Li Wei"),
        ORIGINAL_QUESTION.title(),
        title_case_question,
        title_case_question.lower(),
    ]
    docs_df = documents(spark, enumerate([*texts, generate_text(1, 300).title()]))
    results = collect_by_id(
        find_contamination(docs_df, make_benchmark_df(spark, items))
    )
    assert [results[n].item_id for n in range(5)] == [1, 2, 3, 3, None]
    assert (results[0].coverage, results[0].reparameterised) == (1.0, True)


def test_replaces_spelled_out_numbers_with_number_placeholders(spark):
    texts_df = make_df(
        spark, [("a tenant ran twenty-six miles, sixty sixteen times",)], "text string"
    )
    template, values = texts_df.select(
        to_template(to_spaced_tokens("text")),
        extract_template_values(to_spaced_tokens("text")),
    ).first()
    assert " ".join(template) == "a tenant ran <number> <unit> <number> <number> times"
    assert " ".join(values) == "a tenant ran twentysix miles sixty sixteen times"

    question_template = "a baker puts {} rolls on each of {} trays and sells {} of them so how many are left"
    docs_df = documents(
        spark, [(1, question_template.format("twelve", "three", "twenty-one"))]
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(7, question_template.format(8, 5, 30))])
    )
    assert result_df.first() == (1, True, 1, 7, 1.0, True)


def test_template_tokens_align_with_extracted_values(spark):
    words = "twenty Twenty TWENTY five Five sixteen ten Ada Bo km per 7 3.5 $ % < - , . ß a".split()
    texts = [(" ".join(Random(seed).choices(words, k=30)),) for seed in range(500)]
    texts_df = make_df(spark, texts, "text string")
    result_df = texts_df.select(
        to_template(to_spaced_tokens("text")),
        extract_template_values(to_spaced_tokens("text")),
    )
    for template, values in result_df.collect():
        pairs = zip(template, values, strict=True)
        assert all(token == value or token.startswith("<") for token, value in pairs)


def test_detects_items_regardless_of_surrounding_text(spark):
    rng = Random(1)
    vocabulary = (
        "For All Quiz Time twenty five km per 7 3.5 $ , . ? 水 の NASA the \n".split(
            " "
        )
    )

    def make_random_text(n, *extra_tokens):
        tokens = [*rng.choices(vocabulary, k=n), *extra_tokens]
        return " ".join(rng.sample(tokens, len(tokens)))

    marker_words = [
        rng.choice([str.title, str.lower])(f"x{generate_text(n, 1)}")
        for n in range(200)
    ]
    item_texts = [make_random_text(n % 20, word) for n, word in enumerate(marker_words)]
    item_texts += [
        "Who wrote Hamlet?",
        "Name the capital of France",
        "中国的首都是哪里？",
        "น้ำคืออะไร",
    ]
    doc_texts = [
        f"{make_random_text(5)} Quiz Time For All {text} {make_random_text(5)}"
        for text in item_texts
    ]
    doc_texts += [
        f"{make_random_text(9)} {text} {make_random_text(n % 3)}"
        for n, text in enumerate(item_texts)
    ]
    doc_texts += ["请问中国的首都是哪里答案是北京", "ครูถามว่าน้ำคืออะไรกันแน่"]
    rows = [
        *enumerate(doc_texts),
        (-1, make_random_text(3000)),
        (-2, "中国的人口是多少"),
        (-3, "who wrote it"),
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, enumerate(item_texts))
    )
    assert dict(result_df.select("doc_id", "coverage").collect()) == {
        n: n >= 0 for n, _ in rows
    }


def test_requires_consistent_substitution_for_units_but_not_numbers(spark):
    template = "a hen lays {} eggs in {} {} and rests for {} {} so how many are there"
    docs_df = documents(spark, [(1, template.format(4, 7, "weeks", 1, "week"))])
    docs_df = docs_df.union(
        documents(spark, [(2, template.format(4, 7, "weeks", 2, "hours"))])
    )
    result_df = find_contamination(
        docs_df,
        make_benchmark_df(spark, [(1, template.format(3, 3, "days", 3, "days"))]),
    )
    assert dict(result_df.select("doc_id", "reparameterised").collect()) == {
        1: True,
        2: False,
    }


def reference_coverage(text, item):
    """Return the highest qualifying coverage of ``item`` in ``text``, assuming no adjacent names."""

    def to_template_token(word):
        return "<number>" if word.isdigit() else "<name>" if word.istitle() else word

    def to_lower_template_token(word):
        return to_template_token(word.lower())

    coverages = [0]
    doc_words, item_words = text.split(), item.split()
    window_size = min(len(item_words), 8)
    for normalize_doc, normalize_item in [
        (str.lower, str.lower),
        (to_template_token, to_template_token),
        (to_template_token, to_lower_template_token),
    ]:
        doc_tokens, item_tokens = list(map(normalize_doc, doc_words)), list(
            map(normalize_item, item_words)
        )
        positions_by_offset, covered = defaultdict(set), set()
        for doc_pos, item_pos in product(
            range(len(doc_tokens)), range(len(item_tokens) - window_size + 1)
        ):
            if (
                doc_tokens[doc_pos : doc_pos + window_size]
                == item_tokens[item_pos : item_pos + window_size]
            ):
                positions_by_offset[doc_pos - item_pos].update(
                    range(item_pos, item_pos + window_size)
                )
        for offset, positions in positions_by_offset.items():
            name_pairs = {
                (item_words[pos], doc_words[pos + offset])
                for pos in positions
                if item_tokens[pos] == "<name>"
            }
            if all(
                len(set(names)) >= 0.8 * len(name_pairs) for names in zip(*name_pairs)
            ):
                covered |= positions
        has_enough_literals = (
            normalize_doc is str.lower
            or sum(item_tokens[pos][0] != "<" for pos in covered) >= 4
        )
        if has_enough_literals and (
            len(covered) >= 13 or 5 * len(covered) >= 4 * len(item_words)
        ):
            coverages.append(len(covered) / len(item_words))
    return max(coverages)


def test_coverage_matches_reference_implementation(spark):
    rng, names = Random(2), ["Ada", "Bo", "Cy", "Di"]

    def make_phrase():
        value = rng.choice([rng.choice(names), rng.randrange(4), "", ""])
        return f"{rng.choice(['red', 'cat', 'ran', 'far', 'off', 'big'])} {value}"

    def perturb_item(item):
        name_mapping = dict(
            zip(names, rng.choice([rng.sample, rng.choices])(names, k=4))
        )
        words = [name_mapping.get(word, word) for word in item.split()]
        words = [str(rng.randrange(4)) if word.isdigit() else word for word in words]
        words = rng.choice([words, words, item.split()])[rng.choice([0, 0, 1, 5]) :]
        words.insert(rng.randint(0, len(words)), rng.choice(["", "new"]))
        return " ".join([make_phrase(), "so", *words, make_phrase()])

    items = [
        " ".join(make_phrase() for _ in range(rng.randint(4, 18))) for _ in range(25)
    ]
    texts = [perturb_item(item) for item in items for _ in range(8)]
    expected = {
        n: max(reference_coverage(text, item) for item in items)
        for n, text in enumerate(texts)
    }
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(docs_df, make_benchmark_df(spark, enumerate(items)))
    assert dict(result_df.select("doc_id", "coverage").collect()) == expected
    assert 30 < sum(map(bool, expected.values())) < 170


def test_candidate_filter_keeps_only_documents_containing_short_item(spark):
    rows = [
        (n, f"{generate_text(n, 9)} who pays for the fuel on the road")
        for n in range(50)
    ]
    texts_df = with_doc_key(documents(spark, [*rows, (50, "well why not")])).select(
        "key", "doc.text"
    )
    index = index_benchmark(make_benchmark_df(spark), MatchConfig())
    assert [
        row.key.doc_id
        for row in decontamination._filter_candidates(texts_df, index).collect()
    ] == [50]


@pytest.mark.parametrize(("n_words", "is_leak"), [(11, False), (20, True)])
def test_instruction_shared_across_items_is_matched_once(spark, n_words, is_leak):
    instruction = generate_text("instruction", n_words)
    questions = [
        f"{instruction} x{generate_text(n, 9 if n == 7 else 10)}" for n in range(500)
    ]
    benchmark_df = make_benchmark_df(spark, enumerate(questions))
    docs_df = documents(
        spark, enumerate([*(f"{instruction} {n}" for n in range(100)), questions[99]])
    )
    texts_df = with_doc_key(docs_df).select("key", "doc.text")
    assert (
        decontamination._match_windows(
            texts_df, index_benchmark(benchmark_df, MatchConfig())
        ).count()
        < 101 * 20
    )
    results = dict(
        find_contamination(docs_df, benchmark_df).select("doc_id", "item_id").collect()
    )
    assert results == dict.fromkeys(range(100), 7 if is_leak else None) | {100: 99}


def test_repetitive_item_is_matched_once_per_document_position(spark):
    def make_repetitive_text(n_repeats):
        return " ".join(f"row {n} done" for n in range(n_repeats))

    docs_df = documents(spark, [(1, make_repetitive_text(2000))])
    benchmark_df = make_benchmark_df(spark, [(7, make_repetitive_text(100))])
    texts_df = with_doc_key(docs_df).select("key", "doc.text")
    assert (
        decontamination._match_windows(
            texts_df, index_benchmark(benchmark_df, MatchConfig())
        ).count()
        < 6300
    )
    assert find_contamination(docs_df, benchmark_df).first() == (
        1,
        True,
        1,
        7,
        1.0,
        False,
    )


def test_counts_all_items_sharing_a_template_and_prefers_exact_match(spark):
    template = (
        "a baker puts {} rolls on each of the trays and sells them so how many are left"
    )
    benchmark_df = make_benchmark_df(
        spark, [(n, template.format(n)) for n in range(300)]
    )
    docs_df = documents(spark, [(n, template.format(n)) for n in (42, 999)])
    expected = [(42, True, 300, 42, 1.0, False), (999, True, 300, 0, 1.0, True)]
    assert to_multiset(find_contamination(docs_df, benchmark_df)) == to_multiset(
        expected
    )


def test_drop_contaminated_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (None, REWORDED_QUESTION),
            (3, ORIGINAL_QUESTION),
            (3, ORIGINAL_QUESTION),
        ],
    )
    filtered_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 8
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )


def test_query_avoids_python_udfs_and_finds_verbatim_matches(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = [
        normalize_text(item) for item in read_sample_table(sample_dir, "benchmark")
    ]
    docs = read_sample_table(sample_dir, "documents")
    expected = {
        doc["doc_id"]: any(item in normalize_text(doc) for item in items)
        for doc in docs
    }
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(expected.values())
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected
    assert_no_python_udfs(
        spark, lambda: queries.benchmark_contamination(spark, sample_dir)
    )
