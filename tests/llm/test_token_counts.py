from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seasonbook.llm import queries, token_counts
from seasonbook.llm.batching import batches_by_size
from seasonbook.llm.tables import resolve_tokenizer_path
from seasonbook.llm.token_counts import count_tokens, counter_factory
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_rows,
    with_edge_case_rows,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"_}▁\x1c\x85aZé1²'s ,.\n\t ́好。",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]


def whole_text_counter(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_every_safe_boundary_preserves_counts(name):
    counter = counter_factory(
        resolve_tokenizer_path(name), batch_bytes=16, piece_chars=1
    )()
    reference_count = whole_text_counter(name)
    assert len(list(counter.pieces("one two three"))) == 3

    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
    @settings(max_examples=400, deadline=None, derandomize=True)
    def check(text):
        assert counter.count([text]).tolist() == [reference_count(text)]

    check()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_split_boundaries_are_safe_next_to_any_character(name, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", 100_000)
    characters = map(
        chr, [*range(0x3400), *range(0xFE00, 0x10000), *range(0x10000, 0x33000, 97)]
    )
    lines = [f"{char} {char}, a{char}.\n{char}\n" for char in characters]
    texts = ["".join(lines[start : start + 100]) for start in range(0, len(lines), 100)]
    counts = counter_factory(resolve_tokenizer_path(name))().count(texts)
    assert counts.tolist() == list(map(whole_text_counter(name), texts))


@pytest.mark.parametrize("line", ["12.5,7,1024\n", "3 1415 92 ", '{"a": [1, 2]}\n'])
def test_splits_long_texts_without_words(line):
    counter = counter_factory(resolve_tokenizer_path(TOKENIZER_FILES[0]))()
    assert max(map(len, counter.pieces(line * 600_000))) < 2 * counter.piece_chars
    assert counter.count([line * 3_000]).tolist() == [
        whole_text_counter(TOKENIZER_FILES[0])(line * 3_000)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.side_by_side
def test_counts_edge_case_and_long_texts_without_truncation(spark, name):
    rows = with_edge_case_rows(["plain", random_text("long", 30_000), "z" * 20_000])
    counts_df = count_tokens(documents(spark, rows), resolve_tokenizer_path(name))
    reference_count = whole_text_counter(name)
    assert Counter(
        map(tuple, counts_df.select("doc_id", "n_tokens").collect())
    ) == Counter((doc_id, reference_count(text)) for doc_id, text in rows)


@pytest.mark.side_by_side
def test_query_matches_tokenizer_library_on_sample_data(spark, data_dir):
    reference_count = whole_text_counter(queries.COUNTING_TOKENIZER)
    assert sorted(
        map(tuple, queries.token_counts(spark, data_dir).collect())
    ) == sorted(
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := reference_count(row["text"]),
            n > 512,
        )
        for row in read_sample_rows(data_dir, "documents")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_batches_are_balanced_by_size():
    assert list(batches_by_size([4, 4, 4, 30, 1, 9], int, 10)) == [
        [4, 4],
        [4],
        [30],
        [1, 9],
    ]


def test_unsupported_tokenizer_format_raises():
    with pytest.raises(ValueError, match=".json or .model"):
        counter_factory(resolve_tokenizer_path(queries.ENCODING_RANKS))
