"""Queries that run the corpus operators on a source directory and report per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    try_sum,
)

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.jaccard_join import jaccard_groups
from tallyhouse.llm.license_scan import index_licenses, scan_licenses
from tallyhouse.llm.mixing import plan_mix, round_robin_weights
from tallyhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tallyhouse.llm.repeated_spans import remove_repeated_spans
from tallyhouse.llm.secret_scan import (
    RULES,
    label_by_rules,
    learn_formats,
    scan_secrets,
)
from tallyhouse.llm.tasks import null_to_empty
from tallyhouse.llm.token_counts import add_prefix_tokens
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.vector_codes import encode_vectors, train_codebooks
from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import salted_lookup

NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold excluded from training; false for a null id."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    return fold.eqNullSafe(0)


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus(spark, source, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus(spark, source, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, source))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan each document for secrets using the rules and the formats learned from their matches."""
    docs = read_corpus(spark, source, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(
        docs, learn_formats(label_by_rules(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's edges and group at cosine similarity 0.95, with audited search recall."""
    result = find_near_duplicate_vectors(read_corpus(spark, source, "embeddings"))
    recalls = {"audited_recall": result.recall, "probe_recall": result.probe_recall}
    return result.rows.withColumns(
        {name: lit(x).cast("double") for name, x in recalls.items()}
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove spans of at least 100 bytes that duplicate earlier text.

    Returns each document's removal counts and a digest of its remaining text.
    """
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(read_corpus(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_groups(read_corpus(spark, source, "documents"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, source, "documents"), PACKING_TOKENIZER
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count taken from each document under round-robin source weights 5, 2, 1."""
    docs = read_corpus(spark, source, "documents")
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).drop("row_key")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the 1,024-token limit."""
    return add_prefix_tokens(
        read_corpus(spark, source, "documents"), COUNTING_TOKENIZER
    ).select(
        "doc_id",
        octet_length(null_to_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def compressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's four-byte code, its quantization error and its label's total error."""
    vectors = read_corpus(spark, source, "embeddings", "label")
    codebooks = train_codebooks(vectors)
    encoded = store(encode_vectors(vectors, codebooks).drop("embedding"), "codes").rows
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return salted_lookup(encoded, label_errors, ["label"], spread_by=["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        sha2(lit(codebooks_csv), 256).alias("codebooks_sha256"),
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan each document for licence name mentions and licence notices."""
    docs = read_corpus(spark, source, "documents")
    mention_labels = col("mentions.label")
    notice_labels = col("notices.label")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(docs, index_licenses(docs)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(concat(mention_labels, notice_labels)).alias("labels"),
        col("license_score").alias("score"),
    )
