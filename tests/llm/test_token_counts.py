import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.token_counts import (
    Vocabulary,
    compute_length_histogram,
    length_quantiles,
    compute_token_lengths,
    compute_truncation_totals,
)
from tests.llm.support import (
    make_corpus,
    make_corpus_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_by_key

TEXTS = [*(random_text(n, n * n) for n in range(45)), *["same text"] * 30]
TEXTS += [None, "", "<|endoftext|> größer 😀", random_text(0, 50_000)]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(texts):
    """Count tokens with Hugging Face tokenizers, independently of the library that reads tiktoken rank files."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def histogram(spark, ranks):
    return compute_length_histogram(
        with_conflicting_columns(make_corpus(spark, *((None, text) for text in TEXTS))),
        ranks,
    )


def test_histogram_suffix_sums_match_reference_for_every_length(histogram):
    lengths = reference_token_counts(TEXTS)
    assert collect_by_key(histogram, "n_tokens") == {
        limit: {
            "n_tokens": limit,
            "n_docs": lengths.count(limit),
            "docs_longer": sum(length > limit for length in lengths),
            "tokens_longer": sum(length for length in lengths if length > limit),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "quantile": sum(length <= limit for length in lengths) / len(lengths),
            "truncated_tokens": sum(min(length, limit) for length in lengths),
        }
        for limit in lengths
    }


def test_computes_truncation_totals_and_quantiles_from_histogram(histogram):
    lengths = sorted(reference_token_counts(TEXTS))
    limits = [0, 2, 1000, 2048, 10**9]
    for limit, row in collect_by_key(
        compute_truncation_totals(histogram, limits), "context_limit"
    ).items():
        retained_tokens = sum(min(length, limit) for length in lengths)
        assert tuple(row.values()) == (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )
    quantiles = dict(length_quantiles(histogram, [0, 0.5, 1]).collect())
    assert quantiles == {0: lengths[0], 0.5: lengths[len(lengths) // 2], 1: lengths[-1]}


def test_supports_hugging_face_and_sentencepiece_tokenizer_files(spark):
    sp_processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    texts = TEXTS[-5:-1]
    expected = {
        "byte_bpe_50k.json": reference_token_counts(texts),
        "piece_bpe_32k.model": [len(sp_processor.encode(text or "")) for text in texts],
    }
    for name, lengths in expected.items():
        result_df = compute_token_lengths(
            make_corpus_from_texts(spark, texts),
            Vocabulary.load(get_tokenizer_path(name)),
        )
        assert dict(result_df.collect()) == dict(enumerate(lengths))


def test_empty_corpus_returns_empty_histogram(spark, ranks):
    assert (
        collect_dicts(
            compute_length_histogram(make_corpus_from_texts(spark, []), ranks)
        )
        == []
    )


def test_token_count_is_exact_for_a_million_consecutive_newlines(spark, ranks):
    moderate_run_texts = [
        f"{random_text(0, 50)}{unit * 25_001}Größe{unit}"
        for unit in (" ", "\n", " \t\n", "-", "ab", "é")
    ]
    short_count, long_count = reference_token_counts(
        "a" + "\n" * n_newlines + "b" for n_newlines in (1000, 2000)
    )
    lengths_df = compute_token_lengths(
        make_corpus_from_texts(
            spark, [*moderate_run_texts, "a" + "\n" * 1_100_000 + "b"]
        ),
        ranks,
    )
    expected = [
        *reference_token_counts(moderate_run_texts),
        short_count + 1099 * (long_count - short_count),
    ]
    assert [n_tokens for _, n_tokens in sorted(lengths_df.collect())] == expected
