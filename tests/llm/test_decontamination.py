import random

from loglathe.llm import queries
from loglathe.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    build_searchability_report,
)
from loglathe.plans.joins import BROADCAST_LIMIT_SETTING
from loglathe.session import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, data_folder, run_sql, collect_tuples

# A synthetic exercise with placeholders for two names, two distances and a unit.
EXERCISE_TEMPLATE = (
    "{0} walks exactly {2} {4} to meet {1} while {5} rides about {3} {4} towards {6} and then {7} turns "
    "back with {8} so how many {4} has {9} covered by then?"
)

# More synthetic exercises, either short or mostly placeholders. They take two names, four numbers and two units.
QUESTION_TEMPLATES = (
    "{0} drives {2} {6} in {3} {7} and {4} {6} in {5} {7}. Find the speed.",
    "What is {2} times {3}?",
    "Convert {2} {6} to {7}.",
    "{0} has {2} apples and gives {3} to {1}. How many apples does {0} have left?",
    "If {0} earns {2} {6} and {1} earns {3} {6}, who earns more than {1}?",
    "A tank holds {2} {6}. It loses {3} {6} every {4} {7}. When is it empty?",
)


def fill_template(template, seed):
    rng = random.Random(seed)
    names = rng.sample(
        ["Tom", "Ann", "Li Wei", "Mary Jane", "Olu", "Émile", "Dr Patel"], 2
    )
    numbers = rng.sample(
        ["3", "12", "4.5", "1,200", "seven", "twenty one", "90", "0.25"], 4
    )
    return template.format(
        *names,
        *numbers,
        *rng.sample(["miles", "km", "hours", "days", "litres", "euros"], 2),
    )


def make_exercise(
    name_a="Tom",
    name_b="Ann",
    distance_a="3",
    distance_b="12",
    unit="miles",
    later=None,
):
    return EXERCISE_TEMPLATE.format(
        name_a,
        name_b,
        distance_a,
        distance_b,
        unit,
        *(later or (name_b, name_a, name_a, name_b, name_a)),
    )


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_flags_verbatim_copies_and_consistent_template_variants(spark):
    items = [
        (1, make_exercise()),
        (1, make_exercise()),
        (3, generate_prose("long", 90)),
        (4, "name the seventh planet out"),
        (5, "yes no"),
    ]
    items += [
        (6, None),
        (7, ""),
        (9, make_exercise()),
        (None, generate_prose("unnamed", 20)),
    ]
    texts = [
        f"{generate_prose(1, 40_000)} {make_exercise()}",
        make_exercise().upper().replace(" ", " \N{EM DASH}\n"),
        make_exercise("Mary Jane", "Li", "4.5", "twenty one", "km"),
        make_exercise("Bo", "Cy", later=("Di", "Ed", "Flo", "Gus", "Hal")),
        f"{generate_prose(2)} {generate_prose('long', 14)} {generate_prose(3)}",
        f"{generate_prose(2)} {generate_prose('long', 9)} {generate_prose(3)} yes no",
        "Quiz: name the seventh planet out!",
        generate_prose("unnamed", 20),
    ]
    result = flag_contaminated(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    ).orderBy("doc_id")
    assert collect_tuples(
        result, "contaminated", "n_items", "item_id", "match_kind"
    ) == [
        (True, 2, 1, "verbatim"),
        (True, 2, 1, "verbatim"),
        (True, 2, 1, "template"),
        (False, 0, None, None),
        (True, 1, 3, "verbatim"),
        (False, 0, None, None),
        (True, 1, 4, "verbatim"),
        (True, 1, None, "verbatim"),
    ]


def test_flags_template_variants_but_not_other_questions_with_similar_values(spark):
    # The benchmark items use values that occur in no variant, so there are no verbatim matches.
    items = list(
        enumerate(
            template.format("Sam", "Ida", 60, 2, 45, 8, "yards", "weeks")
            for template in QUESTION_TEMPLATES
        )
    )
    negative_templates = (
        "{0} swims {2} {6} in {3} {7} and rests. Find the lake.",
        "What was {2} plus {3}?",
        "From {2} {6} to {3} {7}.",
        "{0} {2} {6} {3} {7} {1} {4} {6} {5} {7} {0} {2} {6} {3} {7}",
        "{0} has {2} apples and gives {2} to {0}. How many apples does {1} have left?",
        "A tank is {2} {6} long and {3} {6} high.",
    )
    texts = [
        f"{generate_prose(n, 9)}. Exercise: {fill_template((QUESTION_TEMPLATES + negative_templates)[n % 12], n)} Next {generate_prose(-n, 9)}"
        for n in range(720)
    ]
    result = flag_contaminated(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert dict(collect_tuples(result, "doc_id", "item_id")) == {
        n: n % 12 if n % 12 < 6 else None for n in range(720)
    }


def test_matches_short_and_cjk_items_and_reports_unsearchable_items(spark):
    cjk_question = "小明有三个苹果，吃了一个，又买了五个，现在有几个苹果？"
    questions = [
        "why do cats purr?",
        cjk_question,
        "yes no",
        "?!",
        None,
        "What is 6 times 7?",
        "1 2 3",
    ]
    items = make_benchmark_df(spark, enumerate(questions))
    texts = [
        "He asked: Why do cats purr",
        f"今天的题目是{cjk_question}请回答",
        "Yes, no.",
        "yes no maybe",
        "小明喜欢苹果",
        "4 5 6",
    ]
    result = flag_contaminated(documents(spark, enumerate(texts)), items).orderBy(
        "doc_id"
    )
    assert [item_id for item_id, in collect_tuples(result, "item_id")] == [
        0,
        1,
        2,
        None,
        None,
        None,
    ]
    search_modes = [
        mode
        for mode, in collect_tuples(
            build_searchability_report(items).orderBy("item_id"), "searched"
        )
    ]
    assert search_modes == [
        "verbatim",
        "verbatim",
        "whole_text",
        "never",
        "never",
        "template",
        "verbatim",
    ]


def test_edge_case_rows_are_flagged_independently_with_broadcast_disabled(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (4, make_exercise()),
                (None, make_exercise()),
                (None, make_exercise()),
            ],
        )
    )
    items = make_benchmark_df(spark, [(1, make_exercise())])
    with configured(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        flagged = collect_multiset(
            flag_contaminated(docs, items).filter("contaminated"),
            "doc_id",
            "item_id",
            "row_key",
        )
        assert flagged == {(4, 1, "mine"): 1, (None, 1, "mine"): 2}
        assert collect_multiset(drop_contaminated(docs, items)) == collect_multiset(
            with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
        )


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, make_exercise())])
        ).count()
        == 0
    )


def test_query_flags_all_substring_matches_and_few_other_documents(spark):
    data_dir = data_folder("sf0.01")
    substring_matches = run_sql(
        "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)",
        data_dir,
    )
    flagged = {
        doc_id
        for doc_id, in collect_tuples(
            queries.detect_benchmark_contamination(spark, data_dir).filter(
                "contaminated"
            ),
            "doc_id",
        )
    }
    assert (
        set(substring_matches["doc_id"].to_pylist()) <= flagged
        and 0 < len(flagged) <= 1.2 * substring_matches.num_rows
    )
