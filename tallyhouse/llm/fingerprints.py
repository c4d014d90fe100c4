"""Document fingerprints by consistent weighted sampling, in built-in functions only.

This is Ioffe's scheme (2010). For each sample, a term of weight ``S`` draws ``r`` and ``c`` from
Gamma(2, 1) and ``b`` from Uniform(0, 1), all seeded by the term, and bids::

    t = floor(ln(S) / r + b)        ln(a) = ln(c) - r * (t - b + 1)

The lowest bid wins. Two texts agree on the winning term and ``t`` with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger. The bid
depends on nothing but the term and ``t``, so it stands for both in the signature.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.tasks import null_to_empty

NUM_SAMPLES = 64
DIGITS_PER_SAMPLE = 8
# A term is passed over only if it loses by more than rounding could explain.
_ROUNDING_MARGIN = 1 + 1e-9


def _uniform_sql(bits: str, lowest: int, width: int) -> str:
    return f"(((shiftrightunsigned({bits}, {lowest}) & {2**width - 1}) + 0.5D) * {2.0**-width}D)"


class _WeightedHashSql(NamedTuple):
    """SQL for a term's ``ln(a)``, and for a lower bound of ``a * S`` that takes no logarithm."""

    exact: str
    at_least: str


def _build_weighted_hash_sql(
    term: str, log_weight: str, sample: int | str
) -> _WeightedHashSql:
    bits = f"xxhash64({term} + 2L * {sample})"
    exp_minus_r = f"({_uniform_sql(bits, 0, 20)} * {_uniform_sql(bits, 20, 20)})"
    exp_minus_c = f"({_uniform_sql(bits, 40, 12)} * {_uniform_sql(bits, 52, 12)})"
    r = f"(-ln({exp_minus_r}))"
    b = _uniform_sql(f"xxhash64({term} + (2L * {sample} + 1))", 0, 30)
    t = f"if({log_weight} = 0, 0L, floor({log_weight} / {r} + {b}))"
    return _WeightedHashSql(
        exact=f"ln(-ln({exp_minus_c})) - {r} * ({t} - {b} + 1)",
        at_least=f"{exp_minus_r} * (1 - {exp_minus_c})",
    )


def _min_hash_upper_bounds(samples: int) -> Column:
    """The ``a`` that a text's ``heaviest`` term bids in each sample; no winner lies above it."""
    bid = _build_weighted_hash_sql("heaviest.term", "ln(heaviest.weight)", "sample")
    return expr(f"transform(sequence(0, {samples - 1}), sample -> exp({bid.exact}))")


def _weighted_min_hash(sample: int) -> Column:
    """The winning ``ln(a)``. Most terms provably lose to the opening bid without a logarithm."""
    bid = _build_weighted_hash_sql("term", "log_weight", sample)
    has_a_chance = f"{bid.at_least} <= weight * get(opening_bids, {sample})"
    return expr(f"min(if({has_a_chance}, {bid.exact}, double('inf')))")


def _compute_term_frequencies(
    texts: DataFrame, keys: list[str], samples: int
) -> DataFrame:
    """Each row's distinct terms with their counts, found inside the row and without a shuffle."""
    words = regexp_extract_all(lower("text"), lit(r"[^\x20\x09-\x0D]+"), 0)
    terms = col("terms")
    ends = col("ends")
    place = col("place")
    run_end = transform(
        terms, lambda own, i: when(~own.eqNullSafe(get(terms, i + 1)), i + 1)
    )
    runs = transform(
        ends,
        lambda end, i: struct(
            (end - coalesce(get(ends, i - 1), lit(0))).alias("weight"),
            get(terms, end - 1).alias("term"),
        ),
    )
    # Two bits fewer leave room to add a sample's number to a term without overflow.
    hashed = sort_array(transform(words, lambda word: shiftright(xxhash64(word), 2)))
    return (
        texts.select(*keys, xxhash64("text").alias("variant"), hashed.alias("terms"))
        .withColumn("ends", array_compact(run_end))
        .select(*keys, "variant", runs.alias("runs"))
        # As a generator's column, the heaviest term is found once and not again for each sample.
        .withColumn("heaviest", explode_outer(array(array_max("runs"))))
        .withColumn("opening_bids", _min_hash_upper_bounds(samples))
        .select(
            *keys,
            "variant",
            "opening_bids",
            posexplode_outer("runs").alias("place", "run"),
        )
        .select(
            *keys,
            "variant",
            (coalesce(place, lit(0)) == 0).alias("is_first"),
            coalesce("run.term", lit(0)).alias("term"),
            log("run.weight").alias("log_weight"),
            (col("run.weight") * _ROUNDING_MARGIN).alias("weight"),
            "opening_bids",
        )
    )


def fingerprint_texts(
    docs: DataFrame, *keys: str, samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its ``text``, in hexadecimal.

    Terms are the lower-cased words between ASCII white space, weighted by how often they occur.
    Input that is partitioned by any of the keys isn't shuffled again.

    Equal texts have equal fingerprints. Null, empty and blank texts all share one, which agrees
    with no other; a text of any length is read whole. Rows with null or repeated keys each get
    their own result. Other columns are ignored, and no rows give no rows.
    """
    inner = [f"key_{number}" for number in range(len(keys))]
    texts = docs.select(*keys, null_to_empty()).toDF(*inner, "text")
    bids = (
        _compute_term_frequencies(texts, inner, samples)
        .groupBy(*inner, "variant")
        .agg(
            count_if("is_first").alias("copies"),
            array(*map(_weighted_min_hash, range(samples))).alias("bids"),
        )
    )
    mask = 16**DIGITS_PER_SAMPLE - 1
    digits = transform(
        "bids",
        lambda bid: lpad(F.hex(xxhash64(bid).bitwiseAND(mask)), DIGITS_PER_SAMPLE, "0"),
    )
    each_copy = explode(sequence(lit(1), "copies"))
    signed = bids.select(
        *inner, lower(array_join(digits, "")).alias("fingerprint"), each_copy
    )
    return signed.select(*inner, "fingerprint").toDF(*keys, "fingerprint")


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The share of samples on which two fingerprints agree: their estimated weighted similarity."""
    sample = lit(f".{{{DIGITS_PER_SAMPLE}}}")
    samples = (
        regexp_extract_all(fingerprint, sample, 0) for fingerprint in (first, second)
    )
    agreeing = F.filter(zip_with(*samples, lambda a, b: a == b), lambda agrees: agrees)
    return array_size(agreeing) * DIGITS_PER_SAMPLE / length(first)
