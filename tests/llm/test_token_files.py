import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loglathe.llm import queries
from loglathe.llm.addressable_codes import CodeReader, encode
from loglathe.llm.token_files import TokenCorpus, open_token_file
from loglathe.llm.tokenizer import PieceEncoder, SharedTokenizer
from loglathe.session import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_prose,
    unpacked,
    vocabulary_path,
    with_clashing_columns,
)
from tests.support import data_folder, run_sql, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ9é語\x85\xa0\x1c\u2003\u3000\N{GRINNING FACE}",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name, as_text",
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_piece_encoder_matches_reference_tokenizer(monkeypatch, name, as_text):
    monkeypatch.setattr("loglathe.llm.tokenizer._REMEMBERED_PIECES", 50)
    tokenizer_json = Path(vocabulary_path(f"{name}.json")).read_text(encoding="utf-8")
    encoder = PieceEncoder(tokenizer_json, as_text)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = as_text

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
        assert actual == [encoding.ids for encoding in expected]
        for (doc_tokens, spans), encoding in zip(
            encoder.encode_with_offsets(texts), expected, strict=True
        ):
            assert list(map(tuple, spans.tolist())) == encoding.offsets
            assert encoder.decode(doc_tokens) == reference_tokenizer.decode(
                encoding.ids, skip_special_tokens=False
            )

    assert_matches_reference()


@pytest.mark.parametrize("widths", [(8, 4, 4, 8, 8), (1, 2, 4, 1, 8, 8, 8)])
def test_random_access_reads_bounded_number_of_bytes(widths):
    rng = np.random.default_rng(1)
    values = (rng.integers(2**32, size=5000) >> rng.integers(33, size=5000)).astype(
        np.uint32
    )
    encoded, read_sizes = encode(values, widths), []
    reader = CodeReader(
        lambda size, offset: read_sizes.append(size) or encoded[offset : offset + size]
    )
    for start, stop in [(0, 5000), (511, 1025), (7, 7), (4999, 5000)]:
        assert reader.read(start, stop).tolist() == values[start:stop].tolist()
    for position in range(0, 5000, 73):
        read_sizes.clear()
        assert reader[position] == values[position] and sum(read_sizes) <= 70 * len(
            widths
        )
    with pytest.raises(IndexError):
        reader[5000]


def test_encode_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="more than 8 bits"):
        encode(np.array([256], np.uint32), (4, 4))


def test_edge_case_rows_round_trip_in_order_and_support_random_access(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(doc_id)) for doc_id in range(99, 9, -1)),
    ]
    corpus = TokenCorpus(spark, str(tmp_path))
    docs_df = with_clashing_columns(documents(spark, rows))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        corpus.write(docs_df, SharedTokenizer(spark), end_id=2)
    (tmp_path / "files" / "left-by-a-lost-task.dac").write_bytes(b"made-up rubbish")
    start_offsets, doc_ids, token_buffers = zip(
        *sorted(collect_tuples(corpus.documents(), "start", "doc_id", "ids"))
    )
    assert (
        list(doc_ids) == [-5, 1, 2, 3, 4, 4, 4, *range(10, 100), None]
        and corpus.manifest().count() > 1
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids((text for _, text in rows), 2),
    )
    assert sorted(zip(doc_ids, map(unpacked, token_buffers)), key=str) == sorted(
        expected, key=str
    )
    token_stream = unpacked(b"".join(token_buffers))
    assert list(start_offsets) == list(
        accumulate((len(buffer) // 4 for buffer in token_buffers[:-1]), initial=0)
    )

    valid_positions = [*range(0, len(token_stream), 997), len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [(position,) for position in (*valid_positions, -1, len(token_stream), None)],
        "position long",
    )
    expected_nulls = dict.fromkeys([-1, len(token_stream), None])
    assert (
        dict(collect_tuples(corpus.tokens_at(positions_df)))
        == {position: token_stream[position] for position in valid_positions}
        | expected_nulls
    )
    with open_token_file(str(min(tmp_path.glob("files/tokens-*")))) as token_file:
        assert token_file.codes[12345] == token_stream[12345]
    with pytest.raises(FileExistsError):
        corpus.write(docs_df, SharedTokenizer(spark), end_id=2)


def test_empty_table(spark, tmp_path):
    corpus = TokenCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, []), SharedTokenizer(spark), end_id=2)
    assert corpus.documents().count() == 0


def test_query_matches_reference_tokenizer(spark):
    data_dir = data_folder("sf0.001")
    docs = run_sql("FROM documents ORDER BY doc_id", data_dir).to_pydict()
    token_ids = reference_token_ids(docs["text"], 2)
    checksums = (
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    )
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert sorted(
        collect_tuples(queries.round_trip_token_files(spark, data_dir))
    ) == list(expected)
