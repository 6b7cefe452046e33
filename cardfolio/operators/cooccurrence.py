"""Exact item co-occurrence counts, computed without enumerating each owner's item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    expr,
    get,
    posexplode,
)

from cardfolio.functions.arrays import constant_array
from cardfolio.operators.joins import lookup_join

_WORD_BITS = 64


def shared_owner_counts(
    owner_items: DataFrame, owner_col: str, item_col: str, max_dense_items: int = 512
) -> DataFrame:
    """Count the shared ``owners`` of each co-occurring pair (``item_a``, ``item_b``), where ``item_a <= item_b``.

    ``owner_items`` has one row per owner and item, and is read more than once. An item paired with
    itself gives that item's owner count.

    The ``max_dense_items`` most frequent items are encoded as a fixed-size bitmask per owner. Summing each
    bit over an item's owners gives its co-occurrence with all those items at once, in time linear
    in the input. Only pairs of rarer items, which seldom co-occur, are counted with a self-join.
    """
    owner_items = owner_items.selectExpr(f"{owner_col} AS owner", f"{item_col} AS item")
    top_items = (
        owner_items.groupBy("item")
        .count()
        .orderBy(desc("count"), "item")
        .take(max_dense_items + 1)
    )
    dense_items = [row["item"] for row in top_items[:max_dense_items]]
    dense_array = constant_array(dense_items, dict(owner_items.dtypes)["item"])
    indexed_items = owner_items.withColumn(
        "bit", array_position(dense_array, col("item")).cast("int") - 1
    )

    bit_positions = [divmod(bit, _WORD_BITS) for bit in range(max(len(dense_items), 1))]
    bitmasks = (
        indexed_items.filter("bit >= 0")
        .groupBy("owner")
        .agg(
            *(
                expr(
                    f"bit_or(if(bit div {_WORD_BITS} = {word}, shiftleft(1L, bit % {_WORD_BITS}), 0L)) AS word_{word}"
                )
                for word in range(bit_positions[-1][0] + 1)
            )
        )
    )
    pair_counts = (
        lookup_join(indexed_items, bitmasks, "owner", "inner", spread_by="item")
        .groupBy("item", "bit")
        .agg(
            array(
                *(
                    expr(f"sum(bit_get(word_{word}, {offset}))")
                    for word, offset in bit_positions
                )
            ).alias("counts")
        )
        .select("item", "bit", posexplode("counts").alias("other_bit", "owners"))
        .filter("owners > 0 AND other_bit >= bit")
        .select("item", get(dense_array, "other_bit").alias("other"), "owners")
    )
    if len(top_items) > max_dense_items:
        rare_items = indexed_items.filter("bit < 0").drop("bit")
        rare_pairs = lookup_join(
            rare_items,
            rare_items.withColumnRenamed("item", "other"),
            "owner",
            "inner",
            spread_by="item",
        )
        pair_counts = pair_counts.union(
            rare_pairs.filter("item <= other").groupBy("item", "other").count()
        )
    return pair_counts.selectExpr(
        "least(item, other) AS item_a", "greatest(item, other) AS item_b", "owners"
    )
