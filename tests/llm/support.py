"""Synthetic corpus builders and reference implementations of logic shared by several operators."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "block",
    "words",
    "turn",
    "start",
    "spans",
    "blob_id",
    "found_id",
    "listed_id",
    "component_id",
    "n_tokens",
    "name",
    "label",
    "rank",
    "row",
    "digest",
    "payload",
    "toxic",
    "item_id",
    "shard",
    "_salt",
    "stretch",
    "turns",
    "place",
    "symbols",
    "cost",
    "audit",
    "piece_no",
    "path",
    "count",
    "phrase",
)


def make_corpus(spark, *rows):
    return make_df(spark, DOCS_SCHEMA, *rows)


def make_corpus_from_texts(spark, texts):
    return make_corpus(spark, *enumerate(texts))


def with_conflicting_columns(df):
    """Add columns to ``df`` whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_text(seed, n_words, vocabulary=5000):
    """Generate text from independently sampled synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Apply ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(50)}"], [], [words[index], f"x{rng.randrange(50)}"]]
        )
    return " ".join(words)


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def group_by_conversation(rows):
    """Return sorted ``(turn, role, text)`` rows per conversation, replacing null roles and texts with empty strings."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            conv_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, conv_rows in conversations.items()
    }
