"""Data-quality profiles, value counts and cross-tabulations of the cases table.

As elsewhere, rows are aggregated once and the shaping (shares, complete grids
with zero cells, positions) happens on the small aggregate. Complete grids are
built by exploding the sets of observed values, gathered once from the small
table, never by a cross join of row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupaudit.config import AGE_GROUP_ORDER
from groupaudit.operators.fairness import attribute_counts

PROFILE_COLUMNS = ("image", "age_approx", "age", "age_group", "sex", "sex_clean", "diagnosis")


def split_sizes(cases: DataFrame) -> DataFrame:
    """Rows per split plus an 'all' row with the total (0 for an empty table).

    The total is a global aggregate of the small per-split table, so it exists
    even without rows, and the scan and its shuffle are shared by both parts.
    """
    per_split = cases.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = per_split.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        F.lit("all").alias("split"), "rows"
    )
    return per_split.unionByName(total)


def column_profile(cases: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, keys: Sequence[str] = ("image",)) -> DataFrame:
    """Per column: Spark type, missing count and share, distinct values (null counts as one).

    Rows are combined once into a count per combination of values, on which the
    distinct counts run. Columns named in ``keys`` have about as many values as
    there are rows; each of them is grouped by itself.
    """
    types = dict(cases.dtypes)

    def measured(*names: str) -> DataFrame:
        counts = cases.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
        aggs = [F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows")]
        for c in names:
            missing = F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0))
            aggs += [missing.alias(f"{c}__missing"), F.count_distinct(c).alias(f"{c}__distinct")]
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("dtype"),
                F.col(f"{c}__missing").alias("missing_n"),
                F.try_divide(F.lit(100.0) * F.col(f"{c}__missing"), F.col("_rows")).alias("missing_pct"),
                (F.col(f"{c}__distinct") + F.when(F.col(f"{c}__missing") > 0, 1).otherwise(0)).cast("long").alias("unique_n"),
            )
            for c in names
        ]
        return counts.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    parts = [measured(key) for key in columns if key in keys]
    valued = [c for c in columns if c not in keys]
    return reduce(DataFrame.unionByName, parts + [measured(*valued)] * bool(valued))


def duplicate_keys(metadata: DataFrame) -> DataFrame:
    """Surplus rows per (split, image), and all rows whose image occurs more than once."""
    per_split = metadata.groupBy("image", "split").agg(F.count(F.lit(1)).alias("n"))
    per_image = per_split.groupBy("image").agg(F.sum("n").alias("total"), F.sum(F.col("n") - 1).alias("surplus"))
    return per_image.agg(
        F.coalesce(F.sum("surplus"), F.lit(0)).cast("long").alias("duplicates_within_split"),
        F.coalesce(F.sum(F.when(F.col("total") > 1, F.col("total"))), F.lit(0)).cast("long").alias(
            "rows_with_repeated_image"
        ),
    )


def split_summary(cases: DataFrame) -> DataFrame:
    """Per split: size, distinct cases, missing counts, age statistics and share of all rows.

    The exact median keeps one counter per distinct age, so a large split
    costs memory in proportion to its distinct ages, not its rows. Distinct
    cases are counted apart, or every case would carry such counters.
    """
    images = cases.select("split", "image").distinct().groupBy("split").agg(F.count("image").alias("unique_images"))
    per_split = cases.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age").isNull()).alias("age_missing"),
        F.count_if(F.col("sex_clean") == "missing").alias("sex_missing"),
        F.count_if(F.col("diagnosis").isNull()).alias("diagnosis_missing"),
        F.avg("age").alias("age_mean"),
        F.median("age").alias("age_median"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
    )
    both = per_split.join(images.withColumnRenamed("split", "_split"), F.col("split").eqNullSafe(F.col("_split")))
    return both.select(
        "split",
        "rows",
        "unique_images",
        *per_split.columns[2:],
        (F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share_of_total_pct"),
    )


VALUE_COUNT_ATTRIBUTES = ("sex_clean", "age_group", "age_x_sex", "diagnosis")


def value_counts(cases: DataFrame, attributes: Sequence[str] = VALUE_COUNT_ATTRIBUTES) -> DataFrame:
    """Rows per value and split with the share within the split's non-null rows."""
    counts = attribute_counts(cases, attributes, keep_nulls=False)
    per_split = Window.partitionBy("attribute", "split")
    return (
        counts.withColumn("pct_within_split", F.lit(100.0) * F.col("n") / F.sum("n").over(per_split))
        .select("attribute", "split", F.col("group_value").alias("value"), "n", "pct_within_split")
        .orderBy("attribute", "split", F.desc("n"), "value")
    )


CATEGORY_ATTRIBUTES = ("sex_clean", "age_group", "diagnosis")


def category_counts(cases: DataFrame) -> DataFrame:
    """Counts per value and split for charting, with each value's display position.

    Age groups follow their fixed order and are listed even when unobserved;
    other attributes are ranked by their count over both splits.
    """
    counts = attribute_counts(cases, CATEGORY_ATTRIBUTES, keep_nulls=False).withColumnRenamed("group_value", "value")
    age_vocab = F.array(*[F.lit(v) for v in AGE_GROUP_ORDER])
    grid = _grid_with_age_vocab(counts, age_vocab)
    totals = grid.groupBy("attribute", "value").agg(F.sum("n").alias("_total"))
    ranked = totals.withColumn(
        "position",
        F.when(
            F.col("attribute") == "age_group",
            F.array_position(age_vocab, F.col("value")).cast("int"),
        ).otherwise(F.row_number().over(Window.partitionBy("attribute").orderBy(F.desc("_total"), F.asc("value")))),
    )
    return grid.join(ranked.select("attribute", "value", "position"), ["attribute", "value"]).select(
        "attribute", "value", "split", "n", "position"
    )


def _grid_with_age_vocab(counts: DataFrame, age_vocab) -> DataFrame:
    """Every observed (attribute, value) × every observed split, plus the full age vocabulary."""
    listed = F.transform(age_vocab, lambda v: F.struct(F.lit("age_group").alias("attribute"), v.alias("value")))
    axes = counts.agg(F.collect_set(F.struct("attribute", "value")).alias("_values"), F.collect_set("split").alias("_splits"))
    all_values = axes.select(F.explode(F.array_union("_values", listed)).alias("v"), "_splits")
    grid = all_values.select("v.attribute", "v.value", F.explode("_splits").alias("split"))
    return grid.join(counts.select("attribute", "value", "split", "n"), ["attribute", "value", "split"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )


def age_histogram(cases: DataFrame, bins: int = 20) -> DataFrame:
    """Age density per split on ``bins`` equal-width bins shared by the splits.

    The range comes from scalar subqueries (one small job each), so rows are
    binned in a single pass with no join; the top edge falls into the last bin.
    """
    aged = cases.filter(F.col("age").isNotNull()).select("split", "age")
    lo_raw = aged.select(F.min("age")).scalar()
    hi_raw = aged.select(F.max("age")).scalar()
    constant = lo_raw == hi_raw
    lo = F.when(constant, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(constant, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / bins
    binned = aged.select(
        "split",
        F.least(F.floor((F.col("age") - lo) / width).cast("int") + 1, F.lit(bins)).alias("bin"),
        lo.alias("_lo"),
        width.alias("_width"),
    )
    counts = binned.groupBy("split", "bin").agg(F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"), F.first("_width").alias("_width"))
    per_split = counts.groupBy("split").agg(
        F.sum("n").alias("_split_n"), F.first("_lo").alias("_lo"), F.first("_width").alias("_width")
    )
    grid = per_split.select("split", "_split_n", "_lo", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts.select("split", "bin", "n"), ["split", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    return full.select(
        "split",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("bin_end"),
        "n",
        (F.col("n") / (F.col("_split_n") * F.col("_width"))).alias("density"),
    )


def label_by_group_pct(cases: DataFrame, attributes: Sequence[str] = ("sex_clean", "age_group")) -> DataFrame:
    """For labelled training rows: share of each diagnosis falling in each group, zero cells included."""
    labelled = cases.filter((F.col("split") == "train") & F.col("diagnosis").isNotNull())
    combos = labelled.groupBy("diagnosis", *attributes).agg(F.count(F.lit(1)).alias("n"))
    long = combos.select(
        "diagnosis",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes])).alias("g"),
        "n",
    ).select("g.attribute", "diagnosis", "g.group_value", "n")
    counts = long.groupBy("attribute", "diagnosis", "group_value").agg(F.sum("n").alias("n"))
    diagnoses = counts.groupBy("attribute").agg(F.collect_set("diagnosis").alias("_d"), F.collect_set("group_value").alias("_g"))
    grid = diagnoses.select("attribute", F.explode("_d").alias("diagnosis"), "_g").select(
        "attribute", "diagnosis", F.explode("_g").alias("group_value")
    )
    full = grid.join(counts, ["attribute", "diagnosis", "group_value"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    return full.withColumn(
        "pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("attribute", "diagnosis"))
    ).select("attribute", "diagnosis", "group_value", "n", "pct")


def age_by_split_sex_counts(cases: DataFrame) -> DataFrame:
    """Age group × observed (split, sex) pairs, zero counts included."""
    counts = cases.groupBy("age_group", "split", "sex_clean").agg(F.count(F.lit(1)).alias("n"))
    axes = counts.agg(F.collect_set("age_group").alias("_ages"), F.collect_set(F.struct("split", "sex_clean")).alias("_pairs"))
    grid = axes.select(F.explode("_ages").alias("age_group"), "_pairs").select(
        "age_group", F.explode("_pairs").alias("p")
    ).select("age_group", "p.split", "p.sex_clean")
    return grid.join(counts, ["age_group", "split", "sex_clean"], "left").select(
        "age_group", "split", "sex_clean", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def age_sex_share_of_split(cases: DataFrame, splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """Per split: every age group (fixed order) × each sex seen in the split, as % of the split.

    An empty cell of an observed age group is 0; every cell of an age group
    absent from the split is null.
    """
    counts = cases.filter(F.col("split").isin(*splits)).groupBy("split", "age_group", "sex_clean").agg(
        F.count(F.lit(1)).alias("n")
    )
    axes = counts.groupBy("split").agg(
        F.collect_set("sex_clean").alias("_sexes"),
        F.collect_set("age_group").alias("_ages_seen"),
        F.sum("n").alias("_split_rows"),
    )
    vocab = F.array(*[F.lit(v) for v in AGE_GROUP_ORDER])
    grid = axes.select(
        "split", "_sexes", "_ages_seen", "_split_rows", F.posexplode(vocab).alias("_pos", "age_group")
    ).select(
        "split",
        "age_group",
        (F.col("_pos") + 1).cast("int").alias("age_order"),
        F.array_contains("_ages_seen", F.col("age_group")).alias("_age_seen"),
        "_split_rows",
        F.explode("_sexes").alias("sex_clean"),
    )
    full = grid.join(counts, ["split", "age_group", "sex_clean"], "left")
    return full.select(
        "split",
        "age_group",
        "age_order",
        "sex_clean",
        F.when(F.col("_age_seen"), F.lit(100.0) * F.coalesce(F.col("n"), F.lit(0)) / F.col("_split_rows")).alias("pct"),
    )
