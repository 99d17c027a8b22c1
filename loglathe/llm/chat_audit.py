"""Checksums of formatted conversations, for verifying that token ids and loss masks match the source turns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, length, lit, sha2, size, transform

from loglathe.llm.chat_format import decode_conversations
from loglathe.llm.tokenizer import SharedTokenizer


def audit_conversations(
    formatted_df: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Return one audit row per conversation from `format_conversations`, computed from its token ids and loss mask.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a line feed. `loss_sha256` and
    `loss_chars` are the hash and length of the unescaped text selected by the loss mask. `formatted_chars` is the
    length of the full formatted conversation.
    """
    transcript = concat_ws(
        "", transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    )
    loss_text = concat_ws("", "loss_texts")
    return decode_conversations(formatted_df, tokenizer).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
