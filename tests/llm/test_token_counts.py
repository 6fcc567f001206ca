"""Test chunked token counts against each tokenizer library's count for the full text."""

import os
import random

import pytest
import sentencepiece
import tokenizers

from rosterflow.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)

PIECES = [
    " ",
    "   ",
    "\n",
    "the",
    " of",
    "ing",
    "'s",
    "é",
    "é",
    "😀",
    "漢字",
    "123",
    "<s>",
    "<|endoftext|>",
    "▁",
    "...",
]


def make_reference_token_counter(path: str):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "model", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, model):
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    random_texts = [
        "".join(random.Random(seed).choices(PIECES, k=30 + 7 * seed))
        for seed in range(60)
    ]
    wide_overlap_texts = [
        f"{generate_text(1, 30)}{filler * 500}{generate_text(2, 30)}"
        for filler in " a="
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(0, 3000),
        *random_texts,
        *wide_overlap_texts,
    ]
    result = count_tokens(
        documents(spark, texts), path, chunk_chars=101, overlap_chars=24
    )
    reference_counter = make_reference_token_counter(path)
    assert collect_by_doc_id(result, "n_tokens") == [
        (reference_counter(text or ""),) for text in texts
    ]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, ["a"]), "ranks.txt")
