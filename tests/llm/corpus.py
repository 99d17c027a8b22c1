"""Helpers for small test corpora. All words, languages, conversations and addresses in these tests are synthetic."""

import os
import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SYLLABLES = {
    "kor": "ka ko ru mi ta no shi ra".split(),
    "vel": "vel dür sch ber öst gen lich zw".split(),
}

# Null, empty, blank and duplicate texts, duplicate and null ids, and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "twice the very same row"),
    (4, "twice the very same row"),
    (4, "another text, with the same id"),
    (None, "a row without an id: \N{GRINNING FACE} naïve \x00"),
    (-5, " ".join(f"w{i}" for i in range(60_000))),
]

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = "score kept row_key part start ids label host path key count item_id N_WORDS a.b text_hash".split()


def generate_prose(seed, n_words: int = 60, lang: str = "kor") -> str:
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        return (
            "the"
            if position % 7 == 3
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )

    return " ".join(map(generate_word, range(n_words)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text` and optional `lang`, with a null `source`."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: Iterable[str | None], end_id: int) -> list[list[int]]:
    """Encode each full text directly with the `tokenizers` library and append `end_id`."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
