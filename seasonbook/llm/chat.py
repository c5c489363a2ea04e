"""Format conversation turns as training text with a loss mask, and parse it for verification."""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, expr, lit, size, struct

from seasonbook.llm import chat_template
from seasonbook.llm.batching import batches_by_size, map_rows
from seasonbook.llm.chat_template import ConversationFlattener, MediaCosts
from seasonbook.llm.token_counts import counter_factory

PART_FIELDS = {
    "type": "STRING",
    "text": "STRING",
    "uri": "STRING",
    "width": "INT",
    "height": "INT",
    "seconds": "DOUBLE",
    "pages": "INT",
}

_FORMATTED_SCHEMA = """
    conv_id BIGINT, segment BIGINT, piece BIGINT, formatted STRING,
    loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,
    attachments ARRAY<
        STRUCT<turn: BIGINT, offset: BIGINT, type: STRING, uri: STRING, n_tokens: BIGINT>>,
    n_tokens BIGINT"""
_DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, n_attachments BIGINT, n_tokens BIGINT"""


def content_part(kind: str, **fields: Column) -> Column:
    """Build a `text`, `image`, `audio` or `document` part from a subset of `PART_FIELDS`."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a content part has no {', '.join(sorted(unknown_fields))}")
    values = dict.fromkeys(PART_FIELDS, lit(None)) | fields | {"type": lit(kind)}
    return struct(
        *(value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items())
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    costs: MediaCosts = MediaCosts(),
    segment_turns: int = 256,
    piece_chars: int = 4 << 20,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts`.

    Returns the `formatted` text, the `loss_spans` covering the assistant's text, the ordered
    `attachments`, and `n_tokens`: text tokens, plus one per turn marker, plus attachment tokens.
    Offsets are in code points. A conversation usually produces one row. A long one is distributed
    across tasks as one `segment` per `segment_turns` turn numbers, and each segment is split at
    turn boundaries into one `piece` per `piece_chars`. Concatenating the rows by segment and piece,
    nulls last, gives the full conversation.

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role and parts. A null role, text or part is treated as empty, a part of unknown type is treated
    as an attachment, and rows with a null `conv_id` form one conversation.
    """
    make_counter = counter_factory(tokenizer_path)

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = None
        for segment_key, group in itertools.groupby(rows, itemgetter(0, 1)):
            counter = counter or make_counter()
            for piece, batch in enumerate(
                batches_by_size(group, _estimate_turn_chars, piece_chars)
            ):
                flat = ConversationFlattener(costs)
                for *_, turn, role, parts in batch:
                    flat.visit_turn(turn, role, parts or [])
                n_tokens = counter.count(
                    chat_template.split_on_control_tokens(flat.text)
                ).sum()
                n_tokens += 2 * len(batch) + sum(
                    media.n_tokens for media in flat.attachments
                )
                yield *segment_key, piece, flat.text, flat.loss_spans, flat.attachments, n_tokens

    segment = expr(f"turn div {segment_turns}").alias("segment")
    sorted_turns = (
        turns.select("conv_id", segment, "turn", "role", "parts")
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "turn", "role", "parts")
    )
    return map_rows(sorted_turns, format_partition, _FORMATTED_SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted text and return per-conversation counts and digests for verification.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256`
    covers all unescaped text under the loss mask. Hashing is order-dependent, so the pieces of a
    conversation stream through a single task, which holds only one piece at a time.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, pieces in itertools.groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_attachments = n_tokens = 0
            for _, text, loss_spans, attachment_count, token_count in pieces:
                for role, content in chat_template.parse_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in loss_spans:
                    loss_text = chat_template.unescape(
                        text[span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                formatted_chars += len(text)
                n_attachments += attachment_count
                n_tokens += token_count
            digests = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
            )
            yield conv_id, *digests, formatted_chars, n_attachments, n_tokens

    sorted_pieces = (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("segment"), "piece")
        .select("conv_id", "formatted", "loss_spans", size("attachments"), "n_tokens")
    )
    return map_rows(sorted_pieces, digest_partition, _DIGEST_SCHEMA)


def _estimate_turn_chars(row: tuple) -> int:
    parts = filter(None, row[-1] or [])
    return 64 + sum(len(part["text"] or "") + len(part["uri"] or "") for part in parts)
