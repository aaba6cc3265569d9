"""Order-dependent record operators: keep-first, first non-null, ordered concatenation,
forward fill and continuation-line folding.

Row order is explicit: every operator takes the order column(s), normally the
export's line number. Every grouped result is reduced on each map task before
the shuffle (partial aggregation, or a partial window group limit for
keep-first), so a key holding a large share of the rows does not land whole
on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frame import Columns, quoted, require

# Rows per bucket, in units of the order column. One task sorts all rows of a bucket,
# with every column, so that this bounds its memory (some 1.3 KB a row of a wide export).
DEFAULT_FILL_BUCKET = 1 << 16


def _order_expr(cols: Columns, order: str | Sequence[str]) -> Column:
    names = [order] if isinstance(order, str) else list(order)
    require(cols, names, KeyError, "order")
    if len(names) == 1:
        return cols[names[0]]
    return F.struct(*[cols[n].alias(f"o{i}") for i, n in enumerate(names)])


def drop_duplicate_rows(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Keep the first row (smallest ``order``) per key; null keys form one group.

    Written as ``row_number() == 1`` over the key, which Spark plans with a
    partial window group limit: every map task keeps only its first row per
    key before the shuffle, so a hot key arrives as one row per task, and
    columns nobody reads later are pruned from the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    cols = Columns(df)
    require(cols, keys, ValueError, "drop_duplicate_rows")
    require(cols, orders, KeyError, "order")
    window = Window.partitionBy(*[cols[k] for k in keys]).orderBy(*[cols[o] for o in orders])
    ranked = cols.frame.withColumn("__first", F.row_number().over(window))
    return cols.restore(ranked.where(F.col("__first") == 1).drop("__first"))


def group_first_non_null(df: DataFrame, key: str, order: str | Sequence[str]) -> DataFrame:
    """One row per non-null key; each column takes its first non-null value in order."""
    cols = Columns(df)
    require(cols, [key], KeyError, "group_first_non_null")
    o = _order_expr(cols, order)
    k = cols[key]
    others = [n for n in cols.names if n != key]
    aggs = [F.min_by(cols[n], F.when(cols[n].isNotNull(), o)).alias(n) for n in others]
    grouped = cols.frame.where(k.isNotNull()).groupBy(k.alias(key)).agg(*aggs)
    return grouped


def _join_in_order(pairs: Column, sep: str) -> Column:
    """array_join of the ``v`` fields of a list of (o, v) structs, sorted by o; nulls skipped."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["v"]), sep)


def ordered_string_agg(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    sep: str = " | ",
    target: str | None = None,
    bucket_rows: int = DEFAULT_FILL_BUCKET,
) -> DataFrame:
    """Concatenate ``value`` per non-null key in ``order``; nulls skipped, '' kept.

    Two stages: pieces are first joined per (key, order bucket), which splits a
    hot key over many tasks, then the few bucket pieces are joined per key.
    """
    target = target or value
    cols = Columns(df)
    require(cols, [key, value, order], KeyError, "ordered_string_agg")
    k, v, o = cols[key], cols[value], cols[order]
    bucket = F.floor(o / F.lit(bucket_rows))
    stage1 = (
        cols.frame.where(k.isNotNull())
        .groupBy(k.alias("k"), bucket.alias("b"))
        .agg(
            _join_in_order(F.collect_list(F.struct(o.alias("o"), v.cast("string").alias("v"))), sep).alias("part"),
            F.count(v).alias("n"),
        )
    )
    stage2 = stage1.groupBy("k").agg(
        _join_in_order(
            F.collect_list(F.struct(F.col("b").alias("o"), F.when(F.col("n") > 0, F.col("part")).alias("v"))), sep
        ).alias(target)
    )
    return stage2.withColumnRenamed("k", key)


def forward_fill(
    df: DataFrame, column: str, order: str, bucket_rows: int = DEFAULT_FILL_BUCKET, collapse_copies: bool = False
) -> DataFrame:
    """Carry the last non-null value of ``column`` down the whole table in ``order``.

    Leading nulls stay null and '' is a value. Rows are bucketed by
    ``floor(order / bucket_rows)`` and filled inside each bucket; each bucket's
    last non-null value is carried across buckets on a table of one row per
    bucket, and joined back. No step runs the whole table through one task.

    Rows sharing an order value must be copies (equal ``column``). When one
    order value may have very many copies, ``collapse_copies`` fills one row
    per distinct (order, value) -- copies collapse map-side -- and joins the
    filled value back on the order column, where AQE splits a hot value.
    """
    if collapse_copies:
        c = Columns(df)
        require(c, [column, order], KeyError, "forward_fill")
        distinct = c.frame.select(c[order].alias("__o"), c[column].alias("__v")).distinct()
        filled = forward_fill(distinct, "__v", "__o", bucket_rows).withColumnRenamed("__v", "__filled")
        joined = c.frame.join(filled, c[order] == F.col("__o"), "left")
        out = [
            (F.col("__filled") if n == column else F.col(quoted(t))).alias(n) for n, t in zip(c.names, c.temp)
        ]
        return joined.select(*out)
    cols = Columns(df)
    require(cols, [column, order], KeyError, "forward_fill")
    v, o = cols[column], cols[order]
    framed = cols.frame.withColumn("__b", F.floor(o / F.lit(bucket_rows)))
    inside = Window.partitionBy("__b").orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = framed.withColumn("__fill", F.last(v, ignorenulls=True).over(inside))
    lasts = framed.groupBy("__b").agg(F.max_by(v, F.when(v.isNotNull(), o)).alias("__last"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select("__b", F.last("__last", ignorenulls=True).over(before).alias("__carry"))
    joined = local.join(carry, "__b", "left")
    out = []
    for n, t in zip(cols.names, cols.temp):
        c = F.coalesce(F.col("__fill"), F.col("__carry")) if n == column else F.col(quoted(t))
        out.append(c.alias(n))
    return joined.select(*out)


def collapse_synonyms(
    df: DataFrame,
    key: str = "catalogNumber",
    species: str = "Species name",
    author: str = "Author",
    order: str = "line_no",
    target: str = "taxonRemarks",
    sep: str = " | ",
    bucket_rows: int = DEFAULT_FILL_BUCKET,
) -> DataFrame:
    """Fold continuation lines into their specimen.

    The key is forward-filled in order and rows still without one are dropped.
    Nulls in ``species`` and ``author`` become ''. Each line's remark is
    ``species, author`` with commas and spaces stripped from both ends; the
    remarks are joined in order with ``sep`` into ``target``. Every other
    column takes its first non-null value. The key comes first, ``target`` last.

    Lines are folded per (key, order bucket) first, which splits a key with very
    many lines over many tasks, then the few folded lines of each key.
    """
    require(df, [key, species, author, order], KeyError, "collapse_synonyms")
    filled = forward_fill(df, key, order, bucket_rows)
    cols = Columns(filled)
    k, o = cols[key], cols[order]
    sp = F.coalesce(cols[species].cast("string"), F.lit(""))
    au = F.coalesce(cols[author].cast("string"), F.lit(""))
    remark = F.regexp_replace(F.concat(sp, F.lit(", "), au), r"^[, ]+|[, ]+$", "")
    base = cols.frame.where(k.isNotNull()).select(
        *[
            (sp if n == species else au if n == author else F.col(quoted(t))).alias(t)
            for n, t in zip(cols.names, cols.temp)
        ],
        remark.alias("__remark"),
    )
    others = [(n, F.col(quoted(t))) for n, t in zip(cols.names, cols.temp) if n != key]
    # Each value travels with its place, so that the second stage can tell which came first.
    parts = [
        F.min_by(F.struct(v.alias("v"), o.alias("o")), F.when(v.isNotNull(), o)).alias(f"p{i}")
        for i, (_, v) in enumerate(others)
    ]
    remarks = F.collect_list(F.struct(o.alias("o"), F.col("__remark").alias("v")))
    folded = base.groupBy(k.alias("k"), F.floor(o / F.lit(bucket_rows)).alias("b")).agg(
        *parts, _join_in_order(remarks, sep).alias("r")
    )
    firsts = [F.min_by(F.col(f"p{i}")["v"], F.col(f"p{i}")["o"]).alias(n) for i, (n, _) in enumerate(others)]
    joined = _join_in_order(F.collect_list(F.struct(F.col("b").alias("o"), F.col("r").alias("v"))), sep)
    return folded.groupBy(F.col("k").alias(key)).agg(*firsts, joined.alias(target))
