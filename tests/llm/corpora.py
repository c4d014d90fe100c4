"""Small test corpora. All words and texts are synthetic."""

import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_df

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    score predicted secrets size tokens group hub chunk bucket variant start windows symbols removed
    kept row row_key key copies taken target terms fingerprint piece length ids lane turn offset
    sequence_id n_tokens prefix_tokens component_id n_links vector shard draw toxic bytes original
    depth digest origin node parent code error mentions notices n_words word copy
""".split()

# Tokenizer edge cases: whitespace, contractions, combining marks, punctuation and special tokens.
TRICKY_TEXTS = st.lists(
    st.sampled_from(
        [
            *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301'.!<1aAΣİé日🙂",
            *(
                "  ",
                "\n\n",
                "'ll",
                "'re",
                "'s",
                "the",
                " word",
                "2024",
                "<|endoftext|>",
                "<|end",
            ),
        ]
    ),
    max_size=14,
).map("".join)


def words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tü",
        "sé",
        "dor",
        "pa",
        "vin",
        "ß",
        "ex",
        "qu",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for word in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def components(node_ids, links) -> dict:
    """Map each node to the smallest ID in its connected component, using ``links`` as edges."""
    labels = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
