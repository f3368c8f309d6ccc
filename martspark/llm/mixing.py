"""Resample sources to target weights using Poisson replication.

The number of copies of each document is drawn from a Poisson distribution whose mean is the
sampling rate of its source. Draws are hash-based, so reruns and task retries produce the same rows.
Documents are sampled independently, so a source of any size needs only one partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.runtime import materialize

# Max sources to broadcast. With fixed-length hash keys, a rates table this size is a few megabytes.
BROADCAST_SOURCES = 50_000


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    volume: float = 1.0,
) -> DataFrame:
    """Compute the text size ``n_bytes``, ``target_weight`` and sampling ``rate`` per ``source``.

    The target weight is a source's fraction of the output bytes. It is proportional to ``weights``
    if given (missing sources default to 0), otherwise to the source size raised to the power
    ``1 / temperature``. The expected output size is ``volume`` times the input size in bytes. Null
    is treated as a regular source. A source with no text gets a weight and rate of 0.
    """
    if (
        temperature <= 0
        or volume < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and weights and volume not negative"
        )
    n_bytes = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    sizes_df = docs.groupBy("source").agg(n_bytes.alias("n_bytes"))
    raw_weight = (
        F.pow("n_bytes", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weights_df = materialize(
        sizes_df.withColumn("wish", F.when(F.col("n_bytes") > 0, raw_weight))
    )
    total_bytes, total_weight = weights_df.agg(F.sum("n_bytes"), F.sum("wish")).first()
    target_weight = F.try_divide("wish", F.lit(total_weight or 0.0))
    rate = F.try_divide(target_weight * volume * (total_bytes or 0), "n_bytes")
    rates_df = weights_df.select(
        "source", "n_bytes", target_weight.alias("target_weight"), rate.alias("rate")
    )
    return rates_df.fillna(0.0, ["target_weight", "rate"])


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document at the ``rate`` of its ``source`` and shuffle the result.

    Output rows have the columns of ``docs``, a zero-based ``copy`` index, and the ``shuffle_key``
    that the result is sorted by. These two columns overwrite input columns with the same names.

    Sources missing from ``rates`` are dropped. The random draw depends only on ``doc_id``, ``text``
    and ``seed``, so rows with duplicate or null ids share a draw only if their texts also match.
    Texts of any length, including null, are copied unchanged. Empty input returns no rows.
    """
    join_key = F.md5(F.to_json(F.array("source"))).alias("key")
    keyed_docs_df = docs.select(F.struct("*").alias("row"), join_key)
    keyed_rates_df = rates.select(join_key, "rate")
    # Above the threshold both sides are shuffled, and AQE splits partitions of skewed sources.
    should_broadcast = keyed_rates_df.count() <= BROADCAST_SOURCES
    joined_df = keyed_docs_df.join(
        F.broadcast(keyed_rates_df) if should_broadcast else keyed_rates_df, "key"
    )

    sample_hash = F.xxhash64(
        F.lit("copies"), F.lit(seed), F.col("row.doc_id").cast("long"), "row.text"
    )
    n_copies = poisson_quantile(
        F.shiftrightunsigned(sample_hash, 11) / 2**53, F.col("rate")
    )
    replicated_df = joined_df.select(
        "row", F.posexplode(F.array_repeat(F.lit(0), n_copies))
    )
    indexed_df = replicated_df.select(
        F.col("row").withField("copy", F.col("pos")).alias("row")
    )
    mixed_df = indexed_df.select("row.*").withColumn("shuffle_key", shuffle_key(seed))
    return mixed_df.orderBy("shuffle_key", "doc_id", "copy")


def shuffle_key(seed: int = 0) -> Column:
    """Return a deterministic sort key hashed from the seed, ``doc_id``, ``text`` and ``copy``."""
    key_cols = F.col("doc_id").cast("long"), "text", F.col("copy").cast("long")
    return F.xxhash64(F.lit("order"), F.lit(seed), *key_cols)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated once
    the remaining tail probability is below double precision.
    """
    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int"))

    def build_state(log_term: Column, cumulative: Column, quantile: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            cumulative.alias("cumulative"),
            quantile.alias("quantile"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + F.log(mean / count)
        next_state = build_state(log_term, acc["cumulative"] + F.exp(log_term), count)
        return F.when(acc["cumulative"] > probability, acc).otherwise(next_state)

    initial_state = build_state(-mean.cast("double"), F.exp(-mean), F.lit(0))
    return F.when(
        mean > 0, F.aggregate(counts, initial_state, update_state)["quantile"]
    ).otherwise(0)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    )
    source_weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source")
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
