"""Mix sources according to target weights, using subset sum to fit each source's budget to the word.

Each source is repeated for as many full epochs as fit its target. To fill the remainder, documents are counted by
exact length, a knapsack over those counts sets a quota per length, and a seeded ordering selects the documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cdcmart.functions.columns import alias_columns, coalesce_zero
from cdcmart.llm.frames import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    read_table,
    steps,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from cdcmart.llm.knapsack import fit_budget
from cdcmart.llm.texts import TokenizedTexts, counts_to_offsets
from cdcmart.sinks.scratch import materialize

# Default mix: weights assigned round-robin to sources, budget relative to corpus size, and maximum epochs per source.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Approximate number of rows per slice when ranking documents with the same source and length.
SLICE_ROWS = 256

# Struct column that wraps `source` to give a null-safe join key.
_GROUP_COLUMN = "group"
_LENGTH_GROUP_KEY = [_GROUP_COLUMN, "size"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with `doc_id`, `source`, `size`, `source_size`, `target` and `copies` per row of `docs`.

    `size` defaults to the word count, split on ASCII whitespace. The budget is `budget_share` times the total size,
    allocated to sources by `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the source's
    size, and the excess is redistributed to the other sources by weight. The plan is deterministic for the same
    rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight get no budget, and multiple weights for a
    source are summed. A null text or size counts as 0, and such rows are never sampled. Duplicate rows and rows with
    null ids count as separate documents. Other columns are ignored, and an empty input gives an empty plan.
    """
    plan = _build_mix_plan(docs, weights, budget_share, max_epochs, size, seed)
    doc_id = nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id")
    return plan.select(
        doc_id, f"{_GROUP_COLUMN}.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by replicating each row as specified by `plan_mix`, adding a 1-based `copy` column.

    Among rows with the same id, text and source, an arbitrary one is used for all copies.
    """
    row_key = [*DOC_KEY_COLUMNS, _GROUP_COLUMN]
    sampled = _build_mix_plan(
        docs, weights, budget_share, max_epochs, None, seed
    ).filter("copies > 0")
    copy_counts = sampled.groupBy(row_key).agg(F.sum("copies").alias("copies"))
    rows = (
        wrap_rows(docs, *document_key(), _source_group_key())
        .dropDuplicates(row_key)
        .join(copy_counts, row_key)
    )
    return unwrap_rows(
        rows.withColumn("copy", explode(sequence(lit(1), "copies"))), copy="copy"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the distinct sources of `docs`, sorted with nulls last.

    There can be as many sources as hosts, so they are numbered per range partition. Only one count per partition
    is collected to the driver.
    """
    sort_order = asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(
        partitioned.withColumn("range", spark_partition_id()), "source-ranges"
    )
    counts = dict(sources.groupBy("range").count().collect())
    offsets = counts_to_offsets(
        [counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))]
    ) % len(cycle)
    local_index = row_number().over(Window.partitionBy("range").orderBy(sort_order)) - 1
    position = lit(offsets.tolist())[col("range")] + local_index
    return sources.select(
        "source", lit(list(cycle))[position % len(cycle)].alias("weight")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    docs = read_table(spark, source_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs)).withColumn(
        "taken", col("size") * col("copies")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _source_group_key() -> Column:
    return struct(col("source").alias("source")).alias(_GROUP_COLUMN)


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if size is None:
        size = make_text_udf(
            lambda texts: pa.array(TokenizedTexts(texts).counts), "long"
        )("text")
    doc_sizes = docs.select(
        *document_key(),
        _source_group_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    with steps(docs.sparkSession) as checkpoint:
        rows = checkpoint(doc_sizes, "sizes")
        length_counts = checkpoint(
            rows.groupBy(_LENGTH_GROUP_KEY).agg(count("*").alias("n_docs")),
            "length-counts",
        )
        source_sizes = length_counts.groupBy(_GROUP_COLUMN).agg(
            F.sum(col("size") * col("n_docs")).alias("source_size")
        )
        source_weights = (
            weights.groupBy(_source_group_key())
            .agg(F.sum("weight").cast("double").alias("weight"))
            .filter("weight > 0")
        )
        targets = _compute_target_sizes(
            checkpoint(
                source_sizes.join(source_weights, _GROUP_COLUMN, "left"), "sources"
            ),
            budget_share,
            max_epochs,
        )

        quota_inputs = length_counts.join(targets, _GROUP_COLUMN).withColumns(
            dict.fromkeys(("epochs", "quota"), lit(0).cast("long"))
        )
        by_source = quota_inputs.groupBy(f"{_GROUP_COLUMN}.source")
        quotas = checkpoint(
            by_source.applyInArrow(
                lambda group: _compute_quotas(group, seed),
                quota_inputs.schema.toNullable(),
            ),
            "quotas",
        )
        return materialize(
            _sample_by_quota(rows.join(quotas, _LENGTH_GROUP_KEY), seed), "mix-plan"
        )


def _compute_target_sizes(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources absorb the rest."""
    cap = col("source_size") * max_epochs
    weight = coalesce_zero("weight")
    scale, prev_scale = 0.0, -1.0
    while scale > prev_scale:
        is_capped = (weight > 0) & (weight * scale >= cap)
        # Sum weights as decimals so that summation order cannot change a target.
        uncapped_weight = F.sum(when(~is_capped, weight).cast("decimal(38,18)")).cast(
            "double"
        )
        remaining_budget = F.sum("source_size") * budget_share - coalesce_zero(
            F.sum(when(is_capped, cap))
        )
        prev_scale = scale
        scale = max(
            scale,
            sources.agg(try_divide(remaining_budget, uncapped_weight)).first()[0]
            or 0.0,
        )
    return sources.select(
        _GROUP_COLUMN,
        "source_size",
        least(cap, weight * scale).cast("double").alias("target"),
    )


def _compute_quotas(length_counts: pa.Table, seed: int) -> pa.Table:
    """Compute one source's full `epochs` and the `quota` of additional documents for each length.

    A source with n words has fewer than sqrt(2n) + 1 distinct lengths, so the input is small even for large sources.
    """
    length_counts = length_counts.sort_by("size")
    sizes = length_counts["size"].to_numpy()
    counts = length_counts["n_docs"].to_numpy()
    epochs, remaining = divmod(
        round(length_counts["target"][0].as_py()),
        max(length_counts["source_size"][0].as_py(), 1),
    )
    quotas = np.zeros(len(length_counts), np.int64)
    quotas[sizes > 0] = fit_budget(
        sizes[sizes > 0].tolist(), counts[sizes > 0].tolist(), remaining, seed
    )
    base_table = length_counts.drop_columns(["epochs", "quota"])
    return base_table.append_column("epochs", [epochs * (sizes > 0)]).append_column(
        "quota", [quotas]
    )


def _sample_by_quota(rows: DataFrame, seed: int) -> DataFrame:
    """Assign one extra copy to the first `quota` documents of each source and length, ordered by a seeded hash."""
    sample_hash = xxhash64(*DOC_KEY_COLUMNS, lit(seed))
    rows = rows.withColumn("slice", pmod(sample_hash, ceil(col("n_docs") / SLICE_ROWS)))
    slice_key = [*_LENGTH_GROUP_KEY, "slice"]
    running_count = F.sum("count").over(
        Window.partitionBy(_LENGTH_GROUP_KEY).orderBy("slice")
    )
    slice_offsets = (
        rows.groupBy(slice_key)
        .count()
        .select(*slice_key, (running_count - col("count")).alias("before"))
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(slice_key).orderBy(sample_hash, *DOC_KEY_COLUMNS)
    )
    copies = col("epochs") + (rank <= col("quota")).cast("long")
    return rows.join(slice_offsets, slice_key).select(
        *DOC_KEY_COLUMNS,
        *_LENGTH_GROUP_KEY,
        "source_size",
        "target",
        *alias_columns(copies=copies),
    )
