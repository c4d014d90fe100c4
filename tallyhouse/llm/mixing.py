"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in functions.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, each
document gets an exponentially distributed key divided by its quality. Sorting by key yields a
weighted sample without replacement, cut off where the running word count reaches the budget. The
document that crosses the cutoff is truncated to fit.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import deduplicate_by_keys
from tallyhouse.llm.tasks import null_to_empty
from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.operators.running import add_row_number, add_running_totals

MIN_QUALITY = 1e-3
SLICES_PER_SECTION = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SourceWeightFn = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> SourceWeightFn:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = create_map(*(lit(part) for item in weights.items() for part in item))
    weight = coalesce(try_element_at(weight_map, col("source")), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Deal the weights out again and again to the sources in code-point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", isnull("source"))
        numbered = add_row_number(flagged, [], ["is_null", "source"], "number")
        index = ((col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns, get(lit(list(weights)), index).alias("weight")
        )

    return add_weights


def prose_ratio() -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    non_prose_count = regexp_count(null_to_empty(), lit(r"[^\p{L}\s]"))
    return 1 - try_divide(non_prose_count, length(null_to_empty()))


def _row_key() -> Column:
    content_hash = xxhash64(isnull("source"), "source", isnull("text"), "text")
    return concat_ws(":", col("doc_id").cast("string"), content_hash.cast("string"))


def _add_source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, redistributing the excess from capped sources."""
    size = col("source_size")
    weight = col("weight").cast("double")
    cap, scale = size * max_epochs, 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        budget = F.sum(size) * share - F.sum(when(is_capped, cap).otherwise(0))
        new_scale = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale)).drop(
                "weight"
            )
        scale = new_scale


def _key_slice(key: Column, num_docs: Column) -> Column:
    """Bucket a source's keys into ordered slices of at most about ``sqrt(num_docs)`` rows.

    Quality only shifts a key's logarithm, whose density never exceeds 1/e. The bound therefore
    holds for any quality distribution, even when a third of the source has very low quality.
    """
    return floor(log(key) * sqrt(num_docs) / math.e)


def _add_preceding_word_counts(keyed: DataFrame) -> DataFrame:
    """Add ``ahead``, the number of words preceding each document in its source, in key order.

    The running sum is hierarchical: documents per slice, slices per section, sections per source.
    """
    slice_id, size = col("slice"), col("size")
    sliced = keyed.withColumn("slice", _key_slice(col("key"), col("documents")))
    slice_sizes = sliced.groupBy("source", slice_id).agg(F.sum(size).alias("size"))
    section = floor(slice_id / SLICES_PER_SECTION)
    cumulative = add_running_totals(
        slice_sizes, ["source"], slice_id, section, sums=["size"]
    )
    offsets = cumulative.select(
        "source", slice_id, (col("running_size") - size).alias("ahead")
    )
    slice_window = Window.partitionBy("source", slice_id).orderBy(
        "key", "row_key", "serial"
    )
    with_local_offsets = sliced.withColumn(
        "ahead_in_slice", F.sum(size).over(slice_window) - size
    )
    joined = lookup(with_local_offsets, offsets, ["source", "slice"])
    return joined.withColumn("ahead", col("ahead") + col("ahead_in_slice"))


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    *,
    quality: Column | None = None,
    lowest_quality: float = MIN_QUALITY,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that each ``source`` meets its target.

    The budget, ``share`` of the total word count, is split by the weights that ``weight_fn`` adds
    to a table of sources. Targets are capped at ``max_epochs`` times the source size, with the
    excess redistributed to the other sources. Each target is met to within half a word. ``quality``
    defaults to :func:`prose_ratio`. For each row, returns ``doc_id``, ``source``, ``size`` (in
    words), ``source_size``, ``target``, ``copies`` (full copies), ``taken`` (total words sampled)
    and a ``row_key`` for :func:`apply_mix`.

    Null is treated as a regular source. Null, empty or blank texts have size 0 and are never
    sampled. Word counts cover the full text, regardless of length. Quality scores that are null,
    NaN or below ``lowest_quality`` are set to that minimum. Rows with null ids and duplicate rows
    count as documents; identical rows tie and are sampled consecutively. Other columns are ignored.
    Empty input yields empty output.
    """
    if not lowest_quality > 0:
        raise ValueError("the lowest quality must be positive")
    quality = (prose_ratio() if quality is None else quality).cast("double")
    doc_stats = docs.select(
        "doc_id",
        "source",
        regexp_count(null_to_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size"),
        greatest(nanvl(quality, lit(0.0)), lit(lowest_quality)).alias("quality"),
        _row_key().alias("row_key"),
        monotonically_increasing_id().alias("serial"),
    )
    doc_stats = store(doc_stats, "sizes")
    sources = doc_stats.rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = _add_source_targets(
        store(weight_fn(sources), "sources").rows, share, max_epochs
    )

    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2.0**52
    sampling_key = -log(uniform) / col("quality")
    with_targets = salted_lookup(
        doc_stats.rows, sources, ["source"], spread_by=["serial"]
    )
    keyed = store(with_targets.withColumn("key", sampling_key), "keys")
    doc_stats.discard()

    size = col("size")
    budget = F.round("target").cast("bigint")
    epochs = floor(budget / col("source_size"))
    remainder = budget % col("source_size")
    sampled_words = least(size, greatest(remainder - col("ahead"), lit(0)))
    return (
        _add_preceding_word_counts(keyed.rows)
        .withColumn("taken", when(size > 0, epochs * size + sampled_words).otherwise(0))
        .withColumn("copies", expr("if(size > 0, taken div size, 0)"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "row_key",
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Sample and replicate the rows of ``docs`` according to a ``plan`` from :func:`plan_mix`.

    At most one row per source is a partial copy, with ``text`` truncated after the last sampled
    word. Other texts are copied in full, regardless of length. Rows with null, empty or blank text
    are dropped. Rows with the same id, source and text are represented by the smallest such row.
    Other columns are preserved regardless of name, including nulls. Empty input yields empty output.
    """
    keyed = docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
    sampled = plan.filter("taken > 0").select("row_key", "size", "taken")
    words_left = col("words_left")
    text = col("row.text").cast("string")
    words = regexp_extract_all(text, lit(rf"\G[\x20\x09-\x0D]*+{_WORD_PATTERN}"), 0)
    truncated_text = array_join(F.slice(words, 1, words_left.cast("int")), "")
    return (
        deduplicate_by_keys(keyed, "row_key")
        .join(sampled, "row_key")
        .withColumn("words_left", explode(sequence("taken", lit(1), -col("size"))))
        .withColumn(
            "text", when(words_left < col("size"), truncated_text).otherwise(text)
        )
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )
