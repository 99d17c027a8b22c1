import random
import re
from collections import Counter

import pytest

from loglathe.llm import queries
from loglathe.llm.quality_rules import QualityRule, apply_quality_rules
from loglathe.queries.definitions import load_sql_definition
from loglathe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    collect_multiset,
    data_folder,
    get_executed_plan,
    run_sql,
    collect_tuples,
)

SQL = load_sql_definition("basic_quality_counts", queries.SQL_FOLDER)


def test_query_matches_reference_sql_and_labels(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.evaluate_quality_rules(spark, data_dir)
    assert_same_table(
        result_df.drop("kept", "failed_rules").toArrow(), run_sql(SQL, data_dir)
    )
    agreement_counts = collect_multiset(
        result_df.filter("NOT base_failed").join(
            read_table(spark, data_dir, "labels"), "doc_id"
        ),
        "int(kept) = quality",
    )
    assert agreement_counts[True,] >= 0.99 * agreement_counts.total()
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_counts_match_reference_sql_for_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "\n", "é#\x0b", "\xa0"], [9, 9, 2, 1, 1], k=size)
        )
        for size in range(90)
    ]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        "x " * count for count in (5, 6, 50_000)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.evaluate_quality_rules(spark, str(tmp_path)).drop(
        "kept", "failed_rules"
    )
    assert_same_table(result_df.toArrow(), run_sql(SQL, str(tmp_path)))


def test_each_rule_flags_expected_text(spark):
    lines = [generate_prose(seed, 7) for seed in range(10)]
    expected_failures = {
        generate_prose(1, 10): (),
        generate_prose(1, 9): ("too_short",),
        f"{generate_prose(1, 45)} {generate_prose(1, 5)}": (),
        f"{generate_prose(1, 44)} {generate_prose(1, 5)}": ("repeated_words",),
        f"{generate_prose(1, 10)} {'z' * 200}": ("word_length",),
        generate_prose(1, 12) + "####": ("symbols",),
        " ".join(map(str, range(100, 120))): ("digits",),
        generate_prose(1, 20).upper(): ("capitals",),
        generate_prose(1).replace("the ", "tho "): ("stop_words",),
        generate_prose(1) + "\nmenu" * 5: ("repeated_lines",),
        "\n".join(f" - {line}" for line in lines): ("bullet_lines",),
        "...\r\n".join(lines): ("ellipsis_lines",),
    }
    assert (
        dict(
            collect_tuples(
                apply_quality_rules(documents(spark, enumerate(expected_failures))),
                "text",
                "failed_rules",
            )
        )
        == expected_failures
    )


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(1).replace("the ", "tho "), lang)
            for lang in ("en", "kor", None)
        ],
    )
    assert dict(
        collect_tuples(apply_quality_rules(docs_df, language="lang"), "lang", "kept")
    ) == {"en": False, "kor": True, None: False}


def test_handles_custom_rules_edge_case_rows_and_empty_input(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    valid_df = apply_quality_rules(
        docs_df, [QualityRule("size", "n_words", low=1, high=5)]
    ).filter("kept")
    assert collect_multiset(valid_df, "doc_id", "n_words", "score") == {
        (4, 5, "mine"): 2
    }
    assert apply_quality_rules(docs_df, []).filter("kept").count() == len(
        EDGE_CASE_ROWS
    )
    assert apply_quality_rules(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="n_typos"):
        QualityRule("typos", "n_typos")


def test_counts_match_python_reference(spark):
    def compute_expected_counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        symbol_count = sum(char in "#*$%&|<>" for char in text)
        return (
            len(words),
            sum(map(len, words)),
            symbol_count,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(["a ", "b\t", "\n", "<é>\r", "😀"], [9, 5, 3, 1, 1], k=size)
        )
        for size in range(120)
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert collect_tuples(result_df, *count_cols) == list(
        map(compute_expected_counts, texts)
    )
