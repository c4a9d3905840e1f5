"""Reports over the donation tables, for every scope at once.

Counting reports read the scoped donation rows (every donation tagged with its
route and with ``combined``).  Reports on amounts count equal amounts per route and
group first, and derive ``combined`` from these tallies.  Amounts are summed as exact wei and turned
into ETH doubles only at the end.  Medians use the skew-safe exact
quantile operator, so a hot donor or chain is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.functions.amounts import AMOUNT_TYPE, wei_to_eth
from grantscope.functions.labels import fixed_decimals, percent_fixed, percent_trimmed, share_of_total
from grantscope.operators.histogram import equal_width_histogram
from grantscope.operators.quantiles import group_median
from grantscope.operators.ranking import top_rows_per_scope
from grantscope.plans.donations import COMBINED, CROSS_CHAIN, SAME_CHAIN, SCOPES
from grantscope.plans.materialize import materialize

ETH_PLACES = 6
ENTITIES = {"donor": "donor", "recipient": "recipient_id"}


def scope_frame(spark: SparkSession, extra: dict[str, list[str]] | None = None) -> DataFrame:
    """The fixed scope list (optionally crossed with a fixed list of labels) as a tiny table."""
    if not extra:
        return spark.createDataFrame([(s,) for s in SCOPES], "scope string")
    (name, values), = extra.items()
    return spark.createDataFrame([(s, v) for s in SCOPES for v in values], f"scope string, {name} string")


#: What groups a donation at each level, as SQL.
LEVELS = {"all": "''", "origin": "CAST(origin_chain AS STRING)"} | ENTITIES
TALLY_KEYS = ["level", "scope", "key", "amount"]


def amount_tallies(donations: DataFrame, scope: str = "route", levels: Sequence[str] = tuple(LEVELS)) -> DataFrame:
    """How many ``donations`` of each ``amount`` there are per ``level``, ``scope`` and ``key``.

    Levels: 'all' (one group per scope, key ''), 'origin' (non-null origin chain as text), 'donor' and 'recipient'
    (non-null entity).  Each level is grouped from a scan of its own columns.  Totals, means and exact medians
    follow from tallies, and tallies of separate donations add up (see :func:`merged_tallies`).
    """
    parts = []
    for level in levels:
        rows = donations.select(F.lit(level).alias("level"), F.col(scope).alias("scope"), F.expr(LEVELS[level]).alias("key"), "amount")
        parts.append(rows.where(F.col("key").isNotNull()).groupBy(*TALLY_KEYS).agg(F.count(F.lit(1)).alias("donations")))
    return reduce(DataFrame.unionByName, parts)


def merged_tallies(tallies: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``tallies`` after some donations, given by their own tallies, were added and others removed."""
    less = removed.withColumn("donations", -F.col("donations"))
    changed = tallies.unionByName(added).unionByName(less).groupBy(*TALLY_KEYS).agg(F.sum("donations").alias("donations"))
    return changed.where(F.col("donations") != 0)


#: Parts of the keys that are counted to find groups with very many amounts, and the tallies that a small part has at most.
KEY_PARTS, SMALL_PART = 1 << 16, 100_000
STAT_KEYS = ["level", "scope", "key"]


def _sums() -> list[Column]:
    product = F.col("amount") * F.col("donations").cast("decimal(20,0)")
    return [
        F.sum("donations").alias("donations"),
        F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("donations"))), F.lit(0)).alias("amounts"),
        F.sum(product).cast(AMOUNT_TYPE).alias("_total_wei"),
    ]


def _small_group_stats(tallies: DataFrame) -> DataFrame:
    """Sums and exact medians by sorting each group, for ``tallies`` that are dealt out by level and key already."""
    group = Window.partitionBy(*STAT_KEYS)
    counted = F.when(F.col("amount").isNotNull(), F.col("donations")).otherwise(0)
    middle = (F.sum(counted).over(group) - 1).cast("double") * 0.5
    upto = F.sum(counted).over(group.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = tallies.withColumns({"_middle": middle, "_upto": upto, "_from": upto - counted})
    at = lambda rank: F.max(F.when((rank >= F.col("_from")) & (rank < F.col("_upto")), F.col("amount"))).cast("double")
    found = ranked.groupBy(*STAT_KEYS).agg(*_sums(), at(F.floor("_middle")).alias("_low"), at(F.ceil("_middle")).alias("_high"), F.max("_middle").alias("_middle"))
    median = F.col("_low") + (F.col("_high") - F.col("_low")) * (F.col("_middle") - F.floor("_middle"))
    return found.withColumn("_median_wei", median).drop("_low", "_high", "_middle")


def level_stats(tallies: DataFrame, combine: bool = False) -> DataFrame:
    """Per (level, scope, key): rows, non-null amounts, total and mean in ETH, and exact median in ETH.

    With ``combine``, all scopes together are one more, ``combined``.  Most keys have few amounts: their tallies are
    exchanged once and sorted in place.  Only keys in a crowded part take the way that never gathers a group.
    """
    scopes = (lambda x: x.withColumn("scope", F.explode(F.array("scope", F.lit(COMBINED))))) if combine else (lambda x: x)
    placed = tallies.withColumn("_part", F.pmod(F.xxhash64("level", "key"), F.lit(KEY_PARTS)))
    crowded = F.broadcast(placed.groupBy("_part").count().where(F.col("count") > SMALL_PART).select("_part"))
    small = placed.join(crowded, "_part", "left_anti").drop("_part").repartition("level", "key")
    large = scopes(placed.join(crowded, "_part", "left_semi").drop("_part"))
    medians = group_median(large, STAT_KEYS, "amount", "_median_wei", weight="donations")
    stats = _small_group_stats(scopes(small)).unionByName(large.groupBy(*STAT_KEYS).agg(*_sums()).join(medians, STAT_KEYS, "left"))
    return stats.select(
        *STAT_KEYS,
        "donations",
        "amounts",
        "_total_wei",
        wei_to_eth(F.col("_total_wei")).alias("total_amount"),
        F.try_divide(wei_to_eth(F.col("_total_wei")), F.col("amounts")).alias("mean_amount"),
        wei_to_eth(F.col("_median_wei")).alias("median_amount"),
    )


def tally_stats(tallies: DataFrame) -> DataFrame:
    """Statistics of each route's tallies and of both together, scope ``combined``."""
    return level_stats(tallies, combine=True)


def amount_stats(donations: DataFrame) -> DataFrame:
    """Group statistics behind the summary, entity and origin-chain reports, from one exact-median pass.

    One row per scope ('all'), per scope and donor, per scope and recipient
    and per scope and origin chain ('origin').  The table is small next to
    the donations (one row per entity), so writing it once lets every report
    that needs medians read it instead of sorting amounts again.
    """
    return tally_stats(materialize(amount_tallies(donations)))


def entity_amount_stats(stats: DataFrame, level: str, key: str) -> DataFrame:
    """Per scope and non-null ``key``: donations, total, mean and exact median amount in ETH."""
    return stats.where(F.col("level") == F.lit(level)).select(
        "scope", F.col("key").alias(key), "donations", "total_amount", "mean_amount", "median_amount"
    )


def donor_amount_stats(stats: DataFrame) -> DataFrame:
    return entity_amount_stats(stats, "donor", "donor")


def recipient_amount_stats(scoped: DataFrame, stats: DataFrame) -> DataFrame:
    donors = (
        scoped.where(F.col("recipient_id").isNotNull())
        .groupBy("scope", "recipient_id")
        .agg(F.count_distinct("donor").alias("unique_donors"))
    )
    return entity_amount_stats(stats, "recipient", "recipient_id").join(donors, ["scope", "recipient_id"]).select(
        "scope", "recipient_id", "donations", "unique_donors", "total_amount", "mean_amount", "median_amount"
    )


def typical_by_level(stats: DataFrame) -> DataFrame:
    """Per (level, scope) of entity stats: groups, mean of means, median of medians, top entity and its count."""
    entities = stats.where(F.col("level").isin(*ENTITIES))
    agg = entities.groupBy("level", "scope").agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("mean_amount").alias("mean_of_means"),
        F.min(F.struct((-F.col("donations")).alias("_neg"), F.col("key").alias("_k"))).alias("_top"),
    )
    medians = group_median(entities, ["level", "scope"], "median_amount", "median_of_medians")
    return agg.join(medians, ["level", "scope"], "left").select(
        "level",
        "scope",
        "groups",
        "mean_of_means",
        "median_of_medians",
        F.col("_top._k").alias("top"),
        (-F.col("_top._neg")).alias("top_count"),
    )


def typical_entity_amounts(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """Unweighted mean of per-entity means and median of per-entity medians, per scope and entity."""
    typical = typical_by_level(stats).withColumnRenamed("level", "entity")
    frame = scope_frame(spark, {"entity": list(ENTITIES)})
    return frame.join(typical, ["scope", "entity"], "left").select(
        "scope",
        "entity",
        F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
        "mean_of_means",
        "median_of_medians",
    )


SUMMARY_METRICS = [
    "total_donations", "unique_donors", "unique_recipients", "average_amount", "median_amount",
    "total_amount", "top_donor", "top_recipient", "top_donor_count", "top_recipient_count",
    "mean_of_donor_means", "median_of_donor_medians", "mean_of_recipient_means", "median_of_recipient_medians",
]
_ETH_METRICS = {
    "average_amount", "median_amount", "total_amount", "mean_of_donor_means", "median_of_donor_medians",
    "mean_of_recipient_means", "median_of_recipient_medians",
}


def headline_metrics(stats: DataFrame) -> DataFrame:
    """Fourteen headline metrics and the exact total for each scope that has donations.

    Scope totals and per-entity stats come from the :func:`amount_stats`
    table; medians of the entity medians take a second, small pass.
    """
    totals = stats.where(F.col("level") == F.lit("all"))
    typical = typical_by_level(stats)

    def pick(entity: str, col: str):
        return F.max(F.when(F.col("level") == F.lit(entity), F.col(col)))

    per_scope = typical.groupBy("scope").agg(
        pick("donor", "groups").cast("bigint").alias("unique_donors"),
        pick("recipient", "groups").cast("bigint").alias("unique_recipients"),
        pick("donor", "top").alias("top_donor"),
        pick("recipient", "top").alias("top_recipient"),
        pick("donor", "top_count").cast("bigint").alias("top_donor_count"),
        pick("recipient", "top_count").cast("bigint").alias("top_recipient_count"),
        pick("donor", "mean_of_means").alias("mean_of_donor_means"),
        pick("donor", "median_of_medians").alias("median_of_donor_medians"),
        pick("recipient", "mean_of_means").alias("mean_of_recipient_means"),
        pick("recipient", "median_of_medians").alias("median_of_recipient_medians"),
    )
    total_eth = wei_to_eth(F.col("_total_wei"))
    named = totals.select(
        "scope",
        F.col("donations").alias("total_donations"),
        F.try_divide(total_eth, F.col("donations")).alias("average_amount"),
        "median_amount",
        F.coalesce(total_eth, F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("_total_wei").cast("decimal(38,0)").cast("string"), F.lit("0")).alias("total_amount_wei"),
    )
    return named.join(per_scope, "scope", "left")


def donation_summary(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """The headline metrics per scope; an empty scope gives zero counts and total, nulls elsewhere."""
    empty = {"total_donations": 0, "unique_donors": 0, "unique_recipients": 0, "total_amount": 0.0, "total_amount_wei": "0"}
    columns = ["scope", *SUMMARY_METRICS[:6], "total_amount_wei", *SUMMARY_METRICS[6:]]
    return scope_frame(spark).join(headline_metrics(stats), "scope", "left").fillna(empty).select(columns)


def donation_summary_by_round(combined: DataFrame) -> DataFrame:
    """The headline metrics per destination chain and round."""
    rounds = combined.select(F.struct("destination_chain", "round_id").alias("scope"), "amount", *ENTITIES.values())
    tallies = materialize(amount_tallies(rounds, "scope", ("all", *ENTITIES)))
    stats = materialize(level_stats(tallies))  # read several times below
    return headline_metrics(stats).select("scope.*", *SUMMARY_METRICS)


def donation_summary_long(summary: DataFrame) -> DataFrame:
    """The summary as ``(scope, metric, value)`` text rows; ETH values printed with six decimals."""
    texts = []
    for m in SUMMARY_METRICS:
        expr = fixed_decimals(F.col(m), ETH_PLACES) if m in _ETH_METRICS else F.col(m).cast("string")
        texts.append(F.struct(F.lit(m).alias("metric"), expr.alias("value")))
    return summary.select("scope", F.explode(F.array(*texts)).alias("_m")).select(
        "scope", "_m.metric", "_m.value"
    )


def origin_chain_report(stats: DataFrame) -> DataFrame:
    """Per scope and origin chain: count of amounts, total, average and median in ETH, rounded to 6 places."""
    rows = stats.where(F.col("level") == F.lit("origin"))
    total = wei_to_eth(F.col("_total_wei"))
    return rows.select(
        "scope",
        F.col("key").cast("bigint").alias("origin_chain"),
        F.col("amounts").alias("transaction_count"),
        F.bround(total, ETH_PLACES).alias("total_amount"),
        F.bround(F.try_divide(total, F.col("amounts")), ETH_PLACES).alias("average_amount"),
        F.bround(F.col("median_amount"), ETH_PLACES).alias("median_amount"),
    ).orderBy("scope", "origin_chain")


def origin_chain_shares(report: DataFrame) -> DataFrame:
    """Combined per-chain report with each chain's share of transactions and of (rounded) amount."""
    rows = report.where(F.col("scope") == F.lit("combined")).drop("scope")
    everything = Window.partitionBy()
    tx_pct = F.bround(share_of_total(F.col("transaction_count"), F.sum("transaction_count").over(everything)), 2)
    amt_pct = F.bround(share_of_total(F.col("total_amount"), F.sum("total_amount").over(everything)), 2)
    out = rows.withColumns({"transactions_pct": tx_pct, "amount_pct": amt_pct})
    return out.withColumns(
        {
            "transactions_label": percent_trimmed(F.col("transactions_pct")),
            "amount_label": percent_trimmed(F.col("amount_pct")),
        }
    ).orderBy("origin_chain")


def round_report(scoped: DataFrame) -> DataFrame:
    """Donation count and percentage per scope and round id (grouped by id alone)."""
    counts = scoped.where(F.col("round_id").isNotNull()).groupBy("scope", "round_id").agg(
        F.count(F.lit(1)).alias("count")
    )
    pct = share_of_total(F.col("count"), F.sum("count").over(Window.partitionBy("scope")))
    return (
        counts.withColumn("percentage", pct)
        .withColumn("label", percent_fixed(F.col("percentage"), 2))
        .orderBy("scope", "round_id")
    )


DISTRIBUTION_DIMENSIONS = ["origin_chain", "destination_chain", "round_id"]


def donation_distribution(scoped: DataFrame) -> DataFrame:
    """Count and share of donations per scope, dimension and non-null value."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("bigint").alias("value")) for d in DISTRIBUTION_DIMENSIONS]
    )
    exploded = scoped.select("scope", F.explode(pairs).alias("_p")).select("scope", "_p.dimension", "_p.value")
    counts = exploded.where(F.col("value").isNotNull()).groupBy("scope", "dimension", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    share = share_of_total(F.col("count"), F.sum("count").over(Window.partitionBy("scope", "dimension")))
    return counts.withColumn("share", share).withColumn(
        "label", F.concat(F.format_string("%.1f", F.bround(F.col("share"), 1)), F.lit("%"))
    )


def top_entities(scoped: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` per scope, ties by value ascending."""
    counts = scoped.where(F.col(key).isNotNull()).groupBy("scope", key).agg(F.count(F.lit(1)).alias("count"))
    top = top_rows_per_scope(counts, [F.desc("count"), F.asc(key)], k)
    return top.select("scope", "rank", key, "count")


PREVIEW_COLUMNS = [
    "route", "uid", "donor", "recipient_id", "round_id", "amount", "origin_chain", "destination_chain",
    "tx_hash_origin", "tx_hash_destination",
]


def donation_preview(scoped: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` donations of each scope by destination hash, uid and origin hash (nulls last)."""
    order = [F.asc_nulls_last("tx_hash_destination"), F.asc_nulls_last("uid"), F.asc_nulls_last("tx_hash_origin")]
    top = top_rows_per_scope(scoped.select("scope", *PREVIEW_COLUMNS), order, n, rank_name="rn")
    return top.select("scope", "rn", *PREVIEW_COLUMNS)


def amount_histogram(scoped: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width amount bins per scope."""
    return equal_width_histogram(scoped, ["scope"], "amount", bins)


def chain_flow_edges(combined: DataFrame) -> DataFrame:
    """Donation count and ETH per (origin chain, destination chain) with both known."""
    rows = combined.where(F.col("origin_chain").isNotNull() & F.col("destination_chain").isNotNull())
    agg = rows.groupBy("origin_chain", "destination_chain").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("_wei")
    )
    return agg.select("origin_chain", "destination_chain", "count", wei_to_eth(F.col("_wei")).alias("amount_eth"))


def flow_graph_nodes(edges: DataFrame, chain_labels: DataFrame) -> DataFrame:
    """Source nodes 0..N-1 and target nodes N..2N-1 for the chains of the flow edges, by chain id.

    The chains are the distinct ids of the already aggregated edges, so the
    global numbering window runs over a handful of rows.
    """
    chains = (
        edges.select(F.explode(F.array("origin_chain", "destination_chain")).alias("chain_id"))
        .where(F.col("chain_id").isNotNull())
        .distinct()
    )
    numbered = chains.withColumns(
        {
            "_i": (F.row_number().over(Window.orderBy("chain_id")) - 1).cast("int"),
            "_n": F.count(F.lit(1)).over(Window.partitionBy()).cast("int"),
        }
    )
    labelled = numbered.join(chain_labels.select("chain_id", "name", "color"), "chain_id", "left")
    sides = F.array(
        F.struct(F.lit("source").alias("side"), F.col("_i").alias("node")),
        F.struct(F.lit("target").alias("side"), (F.col("_i") + F.col("_n")).alias("node")),
    )
    return labelled.select(
        F.explode(sides).alias("_s"),
        "chain_id",
        F.coalesce(F.col("name"), F.col("chain_id").cast("string")).alias("name"),
        "color",
    ).select(F.col("_s.node").cast("int").alias("node"), F.col("_s.side").alias("side"), "chain_id", "name", "color")


def flow_graph_links(edges: DataFrame, nodes: DataFrame, chain_labels: DataFrame) -> DataFrame:
    """One weighted link per edge between its numbered source and target nodes."""
    src = nodes.where(F.col("side") == "source").select(F.col("chain_id").alias("origin_chain"), F.col("node").alias("source"))
    dst = nodes.where(F.col("side") == "target").select(
        F.col("chain_id").alias("destination_chain"), F.col("node").alias("target")
    )
    colors = chain_labels.select(F.col("chain_id").alias("origin_chain"), "color")
    return (
        edges.join(src, "origin_chain")
        .join(dst, "destination_chain")
        .join(colors, "origin_chain", "left")
        .select("source", "target", "origin_chain", "destination_chain", F.col("count").cast("bigint").alias("value"), "color")
    )


def distinct_chains(combined: DataFrame, chain_labels: DataFrame) -> DataFrame:
    """Every chain seen as origin or destination, with donation counts per side and its label."""
    sides = F.array(
        F.struct(F.col("origin_chain").alias("chain_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(F.col("destination_chain").alias("chain_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
    )
    seen = combined.select(F.explode(sides).alias("_s")).select("_s.*").where(F.col("chain_id").isNotNull())
    counts = seen.groupBy("chain_id").agg(
        F.sum("o").cast("bigint").alias("as_origin"), F.sum("d").cast("bigint").alias("as_destination")
    )
    return counts.join(chain_labels.select("chain_id", "name", "color"), "chain_id", "left").select(
        "chain_id", "name", "color", "as_origin", "as_destination"
    )


def round_totals_by_chain(combined: DataFrame, grant_rounds: DataFrame) -> DataFrame:
    """Per (destination chain, round id): donations by route, distinct donors and recipients, exact amount."""
    agg = combined.groupBy("destination_chain", "round_id").agg(
        F.count(F.lit(1)).alias("donations"),
        F.count(F.when(F.col("route") == CROSS_CHAIN, 1)).alias("cross_chain"),
        F.count(F.when(F.col("route") == SAME_CHAIN, 1)).alias("same_chain"),
        F.count_distinct("donor").alias("unique_donors"),
        F.count_distinct("recipient_id").alias("unique_recipients"),
        F.sum("amount").alias("total_amount_wei"),
    )
    names = grant_rounds.groupBy(F.col("chain_id").alias("destination_chain"), "round_id").agg(F.min("name").alias("name"))
    return agg.join(names, ["destination_chain", "round_id"], "left").select(
        "destination_chain",
        "round_id",
        "name",
        "donations",
        "cross_chain",
        "same_chain",
        "unique_donors",
        "unique_recipients",
        F.col("total_amount_wei").cast("decimal(38,0)").alias("total_amount_wei"),
        wei_to_eth(F.col("total_amount_wei")).alias("total_eth"),
    )


def token_breakdown(combined: DataFrame) -> DataFrame:
    """Per route and token: donations, exact raw amount (no scaling) and distinct donors."""
    return combined.groupBy("route", "token").agg(
        F.count(F.lit(1)).alias("donations"),
        F.sum("amount").cast("decimal(38,0)").alias("total_amount_raw"),
        F.count_distinct("donor").alias("unique_donors"),
    )


def origin_round_matrix(combined: DataFrame) -> DataFrame:
    """Count and ETH per (origin chain, round) with each cell's share of its round."""
    rows = combined.where(F.col("origin_chain").isNotNull())
    agg = rows.groupBy("origin_chain", "round_id").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("_wei"))
    share = share_of_total(F.col("count"), F.sum("count").over(Window.partitionBy("round_id")))
    return agg.select(
        "origin_chain", "round_id", "count", wei_to_eth(F.col("_wei")).alias("amount_eth"), share.alias("round_share")
    )


def donor_route_overlap(combined: DataFrame) -> DataFrame:
    """Per donor: donations and ETH by route, and which routes were used."""
    cross = F.col("route") == CROSS_CHAIN
    same = F.col("route") == SAME_CHAIN
    agg = combined.where(F.col("donor").isNotNull()).groupBy("donor").agg(
        F.count(F.when(cross, 1)).alias("cross_chain_count"),
        F.count(F.when(same, 1)).alias("same_chain_count"),
        F.sum(F.when(cross, F.col("amount"))).alias("_cross_wei"),
        F.sum(F.when(same, F.col("amount"))).alias("_same_wei"),
    )
    routes = (
        F.when((F.col("cross_chain_count") > 0) & (F.col("same_chain_count") > 0), F.lit("both"))
        .when(F.col("cross_chain_count") > 0, F.lit(CROSS_CHAIN))
        .otherwise(F.lit(SAME_CHAIN))
    )
    return agg.select(
        "donor",
        routes.alias("routes"),
        "cross_chain_count",
        "same_chain_count",
        F.coalesce(wei_to_eth(F.col("_cross_wei")), F.lit(0.0)).alias("cross_chain_eth"),
        F.coalesce(wei_to_eth(F.col("_same_wei")), F.lit(0.0)).alias("same_chain_eth"),
    )
