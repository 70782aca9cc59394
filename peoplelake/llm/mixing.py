"""Mix documents to target weights over a tree of groups, such as domain, language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.session import ensure_checkpointing

#: Up to this many leaves the plan of the leaves is broadcast; beyond, it is joined by key.
BROADCAST_LEAVES = 50_000


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null and blank texts."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x09-\x0D\x20]+", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(F.rtrim(trimmed), r"[\x09-\x0D\x20]+"))).cast("long")


def _share(nodes: DataFrame, parent: list[str], node: str) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``capacity``.

    What a full child can't take goes to its siblings in proportion to their weights. Children are
    ordered by how soon they fill up, so running sums tell which ones do.
    """
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    order = family.orderBy((F.col("capacity") / F.col("weight")).asc(), node)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    room = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    marked = nodes.withColumn("_full", F.col("capacity") * F.sum("weight").over(after) <= room * F.col("weight"))
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(family)
    share = F.when(F.col("_full"), F.col("capacity")).otherwise((F.col("budget") - taken) * F.col("weight") / open_weight)
    return marked.select(*parent, node, share.alias("budget"))


def _weighted(nodes: DataFrame, parent: list[str], node: str, known: dict[str, float]) -> DataFrame:
    """Add ``weight``: that of ``known`` for values named there; others weigh what gives them their natural share."""
    if not known:
        return nodes.withColumn("weight", F.col("_size").cast("double"))
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    own = F.create_map(*[F.lit(x) for k, w in known.items() for x in (k, float(w))])[F.col(node)]
    per_token = F.sum(own).over(family) / F.sum(F.when(own.isNotNull(), F.col("_size"))).over(family)
    return nodes.withColumn("weight", F.coalesce(own, F.col("_size") * F.coalesce(per_token, F.lit(1.0))))


def mix_to_weights(docs: DataFrame, key: str, tokens: Column, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                   budget: float = 1.0, epochs: int = 4, seed: int = 1) -> DataFrame:
    """``docs`` with ``copies``: how often each is taken, so that the groups' tokens follow the weights.

    ``levels`` names the levels of the tree from the top, with their values; ``weights`` holds the
    weights of a level's values. Null values and those not named there keep their natural share of their parent, and
    the named ones share the rest; only a weight of 0 leaves a value out. A level without weights keeps its natural
    proportions. ``budget`` is the wanted number of tokens as a multiple of those in ``docs``.
    From the top, each group's budget is split over its children; what a group can't fill with
    ``epochs`` passes over its tokens goes to its siblings, and only what they all can't take to those
    of its ancestors. A leaf takes whole passes, then a prefix of one more in an order drawn from the seed, the
    pass and ``key``. The document in which the prefix ends is taken with the chance that meets the budget on
    average, so that leaves of a single document are not always rounded down to nothing. Null values of a level are a
    group of their own. Documents without tokens are never taken. Rows of equal key are taken together.

    Only sums per leaf and per 4096th of a leaf are ordered, and then the 4096th in which the prefix ends.
    Adds one column per level, ``tokens`` and ``copies``, replacing columns of those names.
    """
    ensure_checkpointing(docs.sparkSession)
    names = list(levels)
    inner = [f"_{n}" for n in names]
    named = {f"_{n}": F.coalesce(c.cast("string"), F.lit("\0none")) for n, c in levels.items()}
    sized = docs.withColumn("_tokens", tokens)
    rows = sized.withColumns(named).where("_tokens > 0")
    narrow = rows.select(F.col(key).alias("_key"), *inner, "_tokens").checkpoint()
    leaves = narrow.groupBy(*inner).agg(F.sum("_tokens").alias("_leaf")).checkpoint()

    wanted = F.lit(float(leaves.agg(F.sum("_leaf")).first()[0] or 0) * budget)
    for name, node in zip(names, inner):  # what is never taken gives its group no room
        leaves = leaves.where(~F.col(node).isin([k for k, w in weights.get(name, {}).items() if w <= 0]))
    plan = None
    for depth, name in enumerate(names):
        parent, node = inner[:depth], inner[depth]
        sizes = leaves.groupBy(*parent, node).agg(F.sum("_leaf").alias("_size"))
        nodes = _weighted(sizes, parent, node, weights.get(name, {})).withColumn("capacity", F.col("_size") * float(epochs)).drop("_size")
        plan = _share(nodes.join(plan, parent) if parent else nodes.withColumn("budget", wanted), parent, node)
    plan = (leaves.join(plan, inner).withColumn("_passes", F.floor(F.col("budget") / F.col("_leaf")))
            .withColumn("_rest", F.col("budget") - F.col("_passes") * F.col("_leaf")).checkpoint())
    if plan.count() <= BROADCAST_LEAVES:
        plan = F.broadcast(plan)

    def draw(of: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("_passes"), F.col(of))

    drawn = (narrow.join(plan.select(*inner, "_passes", "_rest"), inner).withColumn("_draw", draw("_key"))
             .withColumn("_bin", F.shiftright("_draw", 52)))
    bins = drawn.groupBy(*inner, "_bin").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    upto = Window.partitionBy(*inner).orderBy("_bin")
    bins = bins.withColumn("_end", F.sum("_sum").over(upto)).where("_end > _rest and _end - _sum <= _rest")
    last = drawn.join(bins.select(*inner, "_bin", (F.col("_end") - F.col("_sum")).alias("_start")), [*inner, "_bin"])
    within = Window.partitionBy(*inner).orderBy("_draw")
    fits = F.col("_end") <= F.col("_rest")
    cuts = (last.withColumn("_end", F.col("_start") + F.sum("_tokens").over(within))
            .groupBy(*inner).agg(F.min(F.when(~fits, F.col("_draw"))).alias("_next"), F.min(F.when(~fits, F.col("_end"))).alias("_next_end"),
                                 F.coalesce(F.max(F.when(fits, F.col("_end"))), F.first("_start")).alias("_full"), F.first("_rest").alias("_rest")))
    coin = F.pmod(F.xxhash64(F.lit(seed), F.lit("end"), *inner), F.lit(2**31)) / 2**31
    over = coin * (F.col("_next_end") - F.col("_full")) < F.col("_rest") - F.col("_full")
    ends = cuts.select(*inner, F.when(over, F.col("_next")).otherwise(F.col("_next") - 1).alias("_cut"))
    whole = plan.join(ends, inner, "left").select(*inner, "_passes", F.coalesce("_cut", F.lit(-2**63)).alias("_cut")).checkpoint()
    if whole.count() <= BROADCAST_LEAVES:
        whole = F.broadcast(whole)
    copies = (F.col("_passes") + (draw(key) <= F.col("_cut")).cast("int")).cast("int")
    added = {**{n: levels[n] for n in names if n not in docs.columns}, "tokens": F.col("_tokens"), "copies": copies}
    out = rows.join(whole, inner).withColumns(added)
    return out.select(*dict.fromkeys([*docs.columns, *added])).where("copies > 0")
