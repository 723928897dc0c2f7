"""Mix sources by target weight and distribute the result across shuffled shards, using only Spark SQL.

Each source's documents are shuffled once per epoch, sampled up to the source's target, and split into
blocks with roughly equal word counts. The exact per-source block quotas are then split recursively over
a binary tree of shards, with one multivariate hypergeometric draw per node. This gives the same
distribution as a global shuffle of the blocks without sorting them. Each shard takes a contiguous range
of every source's permuted blocks and shuffles its documents locally. All randomness is derived by hashing
the seed, so results are deterministic across reruns and task retries.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from swellhouse.llm.corpus import (
    DOC_KEY,
    WORD,
    with_document_key,
    deduplicate_by_key,
    settle,
)
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
)
from swellhouse.operators.keyed import get_first_per_key
from swellhouse.operators.ranking import with_row_index
from swellhouse.operators.series import Series, SumBefore
from swellhouse.session import get_shuffle_partitions
from swellhouse.storage.scratch import new_scratch_path

# Each source is modelled as an urn of blocks. A tree node with more urns than this spans multiple rows.
URNS_PER_ROW = 256

# Metadata key on a mix's `doc_id` column that stores the manifest path.
MANIFEST = "mix_manifest"

_DOCUMENT_KEY = [*DOC_KEY, "origin"]
_SWAP_ROUNDS = 32
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixConfig:
    """Size and shard layout settings for a mix."""

    volume: float = 1.0
    """Number of words to sample, as a multiple of the corpus word count."""
    max_epochs: int = 1
    """Maximum number of times a document can be sampled."""
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling and sharding plan for a mix. `origin` wraps the source in a struct to make joins null-safe."""

    sizes: DataFrame
    """One row per distinct document: its key, `origin`, `doc_id` and `size`."""
    sources: DataFrame
    """One row per source: `origin`, `source_size` and `target`."""
    placements: DataFrame
    """One row per sampled document copy: its key, `origin`, `size`, `shard` and sort `order` within the shard."""

    def summary(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled), `source` and `shards` per document."""
        doc_shards = self.placements.groupBy(*_DOCUMENT_KEY).agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        joined = join_lookup(self.sizes, doc_shards, _DOCUMENT_KEY, "left").join(
            self.sources, "origin"
        )
        return with_columns(joined, shards="coalesce(shards, array())").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) AS taken",
            "origin.source",
            "shards",
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Apply the plan to its input rows, returning one row per sampled copy, shuffled within each shard.

        The input columns are preserved exactly. Shard positions are written to a manifest, which
        `with_shard_positions` can locate even after the rows have been saved as Parquet.
        """
        manifest_path = new_scratch_path(documents.sparkSession)
        position = (
            row_number().over(
                Window.partitionBy("shard").orderBy("order", *_DOCUMENT_KEY)
            )
            - 1
        )
        positions = sort_array(collect_list(struct("shard", "position"))).alias(
            "places"
        )
        self.placements.withColumn("position", position).groupBy(*_DOCUMENT_KEY).agg(
            positions
        ).write.parquet(manifest_path)

        sampled = deduplicate_by_key(_with_origin(documents), _DOCUMENT_KEY).join(
            self.placements, _DOCUMENT_KEY
        )
        partitioned = sampled.repartition(
            get_shuffle_partitions(documents.sparkSession), "shard"
        )
        ordered = partitioned.sortWithinPartitions("shard", "order", *_DOCUMENT_KEY)
        return ordered.select("row.*").withMetadata("doc_id", {MANIFEST: manifest_path})


def with_shard_positions(mixed: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `shard` and the zero-based `position` in that shard for each row of `MixPlan.documents`.

    `shard` and `position` are null for rows that did not come from a mix.
    """
    df = _with_origin(mixed)
    manifest_path = mixed.schema["doc_id"].metadata.get(MANIFEST)
    placement = lit(None).cast("STRUCT<shard: LONG, position: INT>")
    if manifest_path:
        df = df.hint("merge").join(
            mixed.sparkSession.read.parquet(manifest_path), _DOCUMENT_KEY, "left"
        )
        placement = try_element_at(
            "places",
            row_number().over(
                Window.partitionBy(*_DOCUMENT_KEY).orderBy(*_DOCUMENT_KEY)
            ),
        )
    return df.withColumn("place", placement).select("row.doc_id", "row.text", "place.*")


def build_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Build a `source`/`weight` table by cycling `pattern` over the sources, sorted by code point with nulls last."""
    sources, _ = with_row_index(
        documents.select("source").distinct(), ["isnull(source)", "source"]
    )
    return sources.select(
        "source", lit(list(pattern))[col("position") % len(pattern)].alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `documents` by `source`, given a `weights` table with `source` and `weight` columns.

    The configured volume is allocated to sources by weight. Each source is capped at `max_epochs`, and
    any excess is redistributed to the others. Documents are sampled whole, and each source's final document
    is chosen to get closest to its target. No document repeats until its source has been fully sampled.

    Null is treated as a separate source. Sources without a positive weight and documents without words
    are never sampled. Rows are deduplicated by id, text and source, with null treated as a regular id.
    Other columns pass through unchanged. Ties for the final document are broken by the seeded order.
    Texts are never truncated, and empty input produces an empty mix.
    """
    counts = _with_origin(documents).select(
        *_DOCUMENT_KEY, "row.doc_id", regexp_count("text", lit(WORD)).alias("size")
    )
    sizes = settle(with_columns(counts, size="bigint(size)").distinct())
    sources = settle(_with_quotas(_with_targets(sizes, weights, config), config))
    # Force a sort-merge join: slots are exploded from one root row, so Spark would underestimate and broadcast them.
    slots = _assign_slots_to_shards(sources, config).hint("merge")
    copies = _sample_document_copies(sizes, sources, config).join(
        slots, ["urn", "slot"]
    )
    sort_key = xxhash64(lit(config.seed), *DOC_KEY, "epoch").alias("order")
    placements = settle(copies.select(*_DOCUMENT_KEY, "size", "shard", sort_key))
    return MixPlan(sizes, sources.select("origin", "source_size", "target"), placements)


def _with_origin(documents: DataFrame) -> DataFrame:
    return with_columns(
        with_document_key(documents), origin="struct(string(row.source) AS source)"
    )


def _with_targets(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size and target, raising the words per unit weight until no more sources hit their cap."""
    weights = weights.groupBy(expr("struct(string(source) AS source) AS origin")).agg(
        F.max("weight").alias("weight")
    )
    totals = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    sources = settle(with_columns(totals, weight="greatest(double(weight), 0D)"))
    size = col("source_size")
    weight = col("weight")
    cap = size * config.max_epochs

    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        sums = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sums.first()
        if (
            not uncapped_weight
            or (
                next_rate := (config.volume * total_words - capped_words)
                / uncapped_weight
            )
            <= rate
        ):
            return sources.withColumn("target", least(weight * rate, cap))
        rate = next_rate


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's block `quota` and `urn` index."""
    indexed, _ = with_row_index(sources, ["origin"])
    return with_columns(
        indexed, quota=ceil(col("target") / config.block_words)
    ).withColumnRenamed("position", "urn")


def _truncate_to_target(copies: DataFrame) -> DataFrame:
    """Keep the copies that fit within each source's target, plus the best fit for the remainder if it reduces the error."""
    within_target = expr("start + size <= target")
    overflow = copies.filter(~within_target)
    overflow = join_lookup(
        overflow.drop("start"),
        overflow.groupBy("origin").agg(F.min("start").alias("start")),
        ["origin"],
    )
    best_fit = get_first_per_key(
        overflow, ["origin"], [expr("abs(target - start - size)"), "lot"]
    )
    return copies.filter(within_target).unionByName(
        best_fit.filter("start + size / 2 < target")
    )


def permute_index(number: Column, size: Column, key: Column) -> Column:
    """Map `number` through the pseudorandom permutation of [0, `size`) determined by `key`.

    Uses the swap-or-not shuffle (Hoang et al., 2012): each round pairs indices by a hash-derived sum,
    and one hash bit per pair decides whether to swap them.
    """

    def swap_or_not(index: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - index, size)
        return when(
            xxhash64(key, round_number, greatest(index, partner)) < 0, partner
        ).otherwise(index)

    return aggregate(sequence(lit(1), lit(_SWAP_ROUNDS)), number, swap_or_not)


def _sample_document_copies(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its block's `slot` in the urn."""
    eligible = sizes.filter("size > 0").join(sources.filter("quota > 0"), "origin")
    copies = with_columns(
        eligible, epoch="explode(sequence(0L, ceil(target / source_size) - 1))"
    )
    sort_key = xxhash64(lit(config.seed), "epoch", *DOC_KEY).alias("lot")
    keyed = copies.select(
        *_DOCUMENT_KEY, "size", "epoch", "urn", "quota", "target", sort_key
    )
    with_offsets = Series(
        ["urn"], ["epoch", "lot", *DOC_KEY], longest=sys.maxsize
    ).scan(keyed, start=SumBefore("size"))
    block = expr(f"floor((start + size / 2) / {config.block_words})")
    slot = permute_index(block, col("quota"), xxhash64(lit(config.seed), "urn"))
    return with_columns_evaluated_once(
        _truncate_to_target(settle(with_offsets)), slot=slot
    )


def _hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes when `draws` items are drawn from `population` without replacement.

    Uses the Gumbel-max trick: the argmax of log-probability plus Gumbel noise is an exact sample. Outcomes
    more than 5 * sqrt(sample size) from the mean are skipped; their combined probability is below 1e-21.
    """
    mean = successes * (draws / greatest(population, lit(1)))
    radius = 5 * sqrt(least(successes, draws))
    lower_bound = greatest(
        lit(0), draws - (population - successes), floor(mean - radius)
    )
    upper_bound = least(successes, draws, ceil(mean + radius))

    def make_state(log_mass: Column, best: Column) -> Column:
        return struct(log_mass.alias("log_mass"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("merit"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        best = greatest(
            acc.best, make_candidate(acc.log_mass - ln(-ln(uniform)), outcome)
        )
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return make_state(acc.log_mass + ln(pmf_ratio), best)

    initial_state = make_state(lit(0.0), make_candidate(lit(-math.inf), lower_bound))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_state
    ).best.outcome


def _multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `draws` come from each urn, one urn at a time. The urn `counts` sum to `population`."""

    def make_state(sampled: Column, population: Column, draws: Column) -> Column:
        return struct(
            sampled.alias("taken"), population.alias("pool"), draws.alias("draws")
        )

    def sample_urn(acc: Column, count: Column) -> Column:
        def update_state(drawn: Column) -> Column:
            return make_state(
                array_append(acc.taken, drawn), acc.pool - count, acc.draws - drawn
            )

        urn_seed = xxhash64(seed, F.size(acc.taken))
        # Wrap the draw in a single-element array so it is evaluated once despite being used twice.
        return transform(
            array(_hypergeometric(count, acc.pool, acc.draws, urn_seed)), update_state
        )[0]

    return aggregate(
        counts, make_state(array().cast("ARRAY<LONG>"), population, draws), sample_urn
    ).taken


def _group_urns_into_rows(urns: DataFrame) -> DataFrame:
    """Group each shard's `urns` into numbered rows, with each row's total block count as `pool`."""
    urn_array = sort_array(
        collect_list(struct("urn", "blocks", expr("0L AS first_slot")))
    ).alias("urns")
    return urns.groupBy("shard", expr(f"urn DIV {URNS_PER_ROW} AS row")).agg(
        F.sum("blocks").alias("pool"), urn_array
    )


def _with_block_draws(
    nodes: DataFrame, rows_per_node: int, wanted: int, seed: Column
) -> DataFrame:
    """Sample up to `wanted` blocks from each node, adding the counts per row (`draws`) and per urn (`drawn`).

    A node spans at most `rows_per_node` rows. Sampling across rows and then within each row gives the
    same distribution as a single draw across all urns.
    """
    if rows_per_node == 1:
        nodes = with_columns(nodes, draws=least("pool", lit(wanted)))
    else:
        row_groups = _group_urns_into_rows(
            nodes.selectExpr("shard", "row AS urn", "pool AS blocks")
        )
        row_draws = _with_block_draws(
            row_groups, math.ceil(rows_per_node / URNS_PER_ROW), wanted, xxhash64(seed)
        )
        row_draws = row_draws.selectExpr(
            "shard", "inline(arrays_zip(urns.urn, drawn)) AS (row, draws)"
        )
        nodes = nodes.join(row_draws, ["shard", "row"])
    row_seed = xxhash64(seed, "shard", "row")
    drawn = _multivariate_hypergeometric(
        col("urns.blocks"), col("pool"), col("draws"), row_seed
    )
    return with_columns_evaluated_once(nodes, drawn=drawn)


def allocate_shard_quotas(urns: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Split the `quota` of each zero-indexed `urn` across shards of `shard_blocks` blocks; the last gets the remainder.

    Returns one row per `shard` and `urn`, with the number of allocated `blocks` and their `first_slot`.
    """
    total_blocks, max_urn = urns.selectExpr(
        "zeroifnull(sum(quota))", "zeroifnull(max(urn))"
    ).first()
    nodes = _group_urns_into_rows(
        urns.filter("quota > 0").selectExpr("0L AS shard", "urn", "quota AS blocks")
    )
    rows_per_node = max_urn // URNS_PER_ROW + 1

    def build_child_expr(shard: str, pool: str, blocks: str, first_slot: str) -> str:
        allocation = (
            f"struct(it.urn AS urn, {blocks} AS blocks, {first_slot} AS first_slot)"
        )
        allocations = f"zip_with(urns, drawn, (it, n) -> {allocation})"
        return f"struct({shard} AS shard, row, {pool} AS pool, filter({allocations}, it -> it.blocks > 0) AS urns)"

    for height in reversed(
        range((max(total_blocks - 1, 0) // shard_blocks).bit_length())
    ):
        node_seed = xxhash64(lit(seed), lit(height))
        nodes = _with_block_draws(
            settle(nodes) if rows_per_node > 1 else nodes,
            rows_per_node,
            2**height * shard_blocks,
            node_seed,
        )
        left = build_child_expr("shard", "draws", "n", "it.first_slot")
        right = build_child_expr(
            f"shard + {2**height}", "pool - draws", "it.blocks - n", "it.first_slot + n"
        )
        nodes = nodes.selectExpr(f"inline(array({left}, {right}))").filter("pool > 0")
        if height % _LEVELS_PER_STAGE == _LEVELS_PER_STAGE // 2:
            nodes = nodes.repartition(
                get_shuffle_partitions(urns.sparkSession), "shard", "row"
            )
    return nodes.selectExpr("shard", "inline(urns)")


def _assign_slots_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the assigned `shard` for each `urn` and `slot`."""
    return allocate_shard_quotas(sources, config.shard_blocks, config.seed).selectExpr(
        "shard", "urn", "explode(sequence(first_slot, first_slot + blocks - 1)) AS slot"
    )
