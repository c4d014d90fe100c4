"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return exactly the columns of ``documents``. Every stage reads texts without
truncation, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from tallyhouse.llm.corpus import COLUMNS, deduplicate_by_keys, read_corpus
from tallyhouse.llm.jaccard_join import jaccard_groups
from tallyhouse.llm.mixing import apply_mix, plan_mix, round_robin_weights
from tallyhouse.llm.packing import training_sequences
from tallyhouse.llm.queries import (
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_training_labels,
)
from tallyhouse.llm.secret_scan import label_by_rules, learn_formats, redact_secrets
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.workspace import store
from tallyhouse.session import build_session

DOCUMENT_COLUMNS = COLUMNS["documents"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's labels.

    Rows are scored independently, with null texts treated as empty. If there are no labels, all
    rows are kept.
    """
    model = train_toxicity(docs, read_training_labels(spark, sf_dir))
    return score_toxicity(docs, model).filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Rows with no words or a null id never match as near duplicates and are kept. Rows sharing an id
    are kept or dropped together, then deduplicated on id and text, keeping the smallest row.
    """
    duplicates = jaccard_groups(docs).filter("doc_id != component_id")
    retained_docs = docs.select(*DOCUMENT_COLUMNS).join(
        duplicates, "doc_id", "left_anti"
    )
    return deduplicate_by_keys(retained_docs, "doc_id", "text")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted texts.

    No rows are dropped. Null, empty and secret-free texts are unchanged, and duplicate rows are
    redacted identically.
    """
    originals = docs.select(*DOCUMENT_COLUMNS, col("text").alias("original"))
    redacted = redact_secrets(originals, learn_formats(label_by_rules(docs)))
    return _recompute_char_counts(redacted, col("text") != col("original"))


def _recompute_char_counts(docs: DataFrame, has_changed: Column) -> DataFrame:
    n_chars = when(has_changed, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to round-robin source weights of 5, 2 and 1.

    One row per source may be truncated to meet its target. A null source counts as its own source,
    duplicate rows count as separate documents, and rows with no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS, octet_length("text").alias("whole_bytes"))
    mixed = apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))
    return _recompute_char_counts(mixed, octet_length("text") < col("whole_bytes"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, including duplicates and null ids; a null text is one token."""
    return training_sequences(docs, PACKING_TOKENIZER)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source's documents, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        result = store(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the training sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds the documents and labels")
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
