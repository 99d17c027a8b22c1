import random
from collections import Counter, defaultdict

from loglathe.llm import queries
from loglathe.llm.packing import (
    MIN_SPLIT_TOKENS,
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from loglathe.llm.tokenizer import SharedTokenizer
from loglathe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_prose,
    unpacked,
    with_clashing_columns,
)
from tests.support import (
    collect_multiset,
    data_folder,
    get_executed_plan,
    records,
    collect_tuples,
)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 20
        )

    packer = SumOfSquaresPacker(20)
    fill_levels = []
    rng = random.Random(1)
    for size in (rng.choice([3, 4, 7, 11, 20]) for _ in range(300)):
        candidates = [*fill_levels, 0]
        feasible_windows = [
            i for i, level in enumerate(candidates) if level + size <= 20
        ]
        best = min(
            (
                sum_of_squares(
                    [*candidates[:i], candidates[i] + size, *candidates[i + 1 :]]
                ),
                -candidates[i],
            )
            for i in feasible_windows
        )
        window, offset = packer.place(size)
        assert offset == candidates[window] == -best[1]
        fill_levels[window : window + 1] = [offset + size]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(doc_id, doc_id % 70)) for doc_id in range(10, 300)),
    ]
    docs = with_clashing_columns(documents(spark, rows)).coalesce(2)
    segments = pack_documents(docs, SharedTokenizer(spark), end_id=1, capacity=128)
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for segment in records(segments.orderBy("offset")):
        ids = unpacked(segment["ids"])
        assert segment["offset"] == len(sequences[segment["sequence_id"]]) and segment[
            "length"
        ] == len(ids)
        assert segment["length"] == segment["doc_tokens"] or segment["doc_tokens"] > 128
        sequences[segment["sequence_id"]] += ids
        packed_tokens.update(
            (segment["doc_id"], *token) for token in enumerate(ids, segment["start"])
        )
    expected = zip(rows, reference_token_ids((text for _, text in rows), 1))
    assert packed_tokens == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate(ids)
    )
    padded = collect_tuples(
        build_padded_sequences(segments, pad_id=7, capacity=128), "sequence_id", "ids"
    )
    assert {sequence_id: unpacked(ids) for sequence_id, ids in padded} == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i // 2, generate_prose(i, i)) for i in range(40)]
    tokenizer = SharedTokenizer(spark)
    forward, backward = (
        pack_documents(documents(spark, input_rows).coalesce(1), tokenizer, 1, 99)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_multiset(forward) == collect_multiset(backward)


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), SharedTokenizer(spark), end_id=1).count()
        == 0
    )


def test_query_has_low_padding_overhead_and_no_shuffle(spark):
    segments = queries.compute_packing_layout(spark, data_folder("sf0.01"))
    fill_levels = [
        level
        for _, level in collect_tuples(segments.groupBy("sequence_id").sum("length"))
    ]
    assert max(fill_levels) == 2048 and sum(fill_levels) >= 0.99 * 2048 * len(
        fill_levels
    )
    assert "Exchange" not in get_executed_plan(segments)


def test_query_layout_matches_brute_force_packing(spark):
    def sum_of_squares_after(window, level):
        level_counts = Counter((open_levels | {window: level}).values())
        return sum(
            count**2 for level, count in level_counts.items() if 0 < level < 2048
        )

    data_dir, open_levels, next_window, expected = (
        data_folder("sf0.01"),
        {},
        0,
        Counter(),
    )
    docs = collect_tuples(
        read_table(spark, data_dir, "documents").orderBy("doc_id"), "doc_id", "text"
    )
    for (doc_id, _), ids in zip(
        docs, reference_token_ids((text for _, text in docs), queries.PACKING_END_ID)
    ):
        remaining, is_oversized = len(ids), len(ids) > 2048
        while remaining:
            min_space = min(remaining, MIN_SPLIT_TOKENS) if is_oversized else remaining
            candidates = [
                (window, level)
                for window, level in (open_levels | {next_window: 0}).items()
                if level + min_space <= 2048
            ]
            window, level = min(
                candidates,
                key=lambda candidate: (
                    sum_of_squares_after(candidate[0], candidate[1] + remaining),
                    candidate[1] if is_oversized else -candidate[1],
                ),
            )
            length = min(remaining, 2048 - level)
            expected[doc_id, len(ids) - remaining, length, level] += 1
            open_levels[window], next_window, remaining = (
                level + length,
                max(next_window, window + 1),
                remaining - length,
            )
            open_levels = {
                window: level for window, level in open_levels.items() if level < 2048
            }
    assert (
        collect_multiset(
            queries.compute_packing_layout(spark, data_dir),
            "doc_id",
            "start",
            "length",
            "offset",
        )
        == expected
    )
