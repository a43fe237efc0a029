import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.hashing import (
    deduplicate_hashes,
    hash_ngrams,
    hash_shingles,
    hash_words,
)
from tests.llm.support import words_of

TEXTS = st.lists(st.text("aAbé\0\u00a0 \t\n\x1c", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_hashes = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in words_of(text)]
    assert word_hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, word_hashes.values)))
        == len(set(words))
        == len(set(word_hashes.values))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_match_python_sets(texts, width):
    shingle_sets = deduplicate_hashes(
        hash_shingles(
            hash_words([text.encode() for text in texts]), width, keep_short=True
        )
    )
    for size, words in zip(shingle_sets.lengths, map(words_of, texts)):
        assert size == len(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width, 0) + 1)
                if words
            }
        )


def test_long_word_hash_depends_on_every_byte():
    word = b"a" * 100_000
    variants = [
        word,
        word + b"a",
        *(word[:i] + b"b" + word[i + 1 :] for i in (0, 8, 50_001, 99_999)),
    ]
    assert len(set(hash_words(variants).values)) == len(variants)


def test_ngram_hashes_do_not_collide_across_orders():
    ngram_hashes = hash_ngrams(hash_words([b"a b c", b"d"]), 3)
    assert len(np.unique(ngram_hashes)) == ngram_hashes.size
