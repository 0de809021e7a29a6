"""Reports on duplicate image-caption pairs: what a merge would remove, and where rows conflict."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    concat_ws,
    desc,
    expr,
    row_number,
    when,
)

from polycaption.functions.columns import (
    columns_except,
    quote_identifiers,
    quote_identifier,
)
from polycaption.functions.keys import PAIR_KEY, fingerprint
from polycaption.operators.combine import union_by_name, union_with_source_label
from polycaption.operators.dedup import group_by_key

# HyperLogLog sketches have 2**14 registers: 8 KiB each, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def overlap_report(
    main_df: DataFrame, additional_df: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Report overlap in three rows: pairs only in ``main_df``, only in ``additional_df``, in both.

    Each row counts the distinct pairs, their rows in each table, and the rows a merge would remove.
    """
    key_cols = quote_identifiers(keys)
    pair_counts = (
        main_df.selectExpr(*key_cols, "true AS _main")
        .union(additional_df.selectExpr(*key_cols, "false AS _main"))
        .groupBy(*key_cols)
        .agg(expr("count_if(_main) AS _m"), expr("count_if(NOT _main) AS _a"))
    )
    conditions = {
        "main_only": "_a = 0",
        "additional_only": "_m = 0",
        "both": "_m > 0 AND _a > 0",
    }
    report_structs = ", ".join(
        f"struct('{name}' AS presence, count_if({condition}) AS n_pairs,"
        f" nvl(sum(_m) FILTER (WHERE {condition}), 0) AS n_main_rows,"
        f" nvl(sum(_a) FILTER (WHERE {condition}), 0) AS n_additional_rows)"
        for name, condition in conditions.items()
    )
    return (
        pair_counts.selectExpr(f"array({report_structs}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr("*", "n_main_rows + n_additional_rows - n_pairs AS n_removed")
    )


def find_conflicting_duplicates(
    df: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return keys whose duplicates conflict, with row and version counts and differing columns."""
    non_key_cols = columns_except(df, keys)
    versions_df = df.groupBy(*quote_identifiers(df.columns)).agg(
        expr("count(*) AS _copies")
    )
    differing_cols = [
        when(expr(f"min({c}) <> max({c}) OR count({c}) NOT IN (0, count(*))"), name)
        for name, c in zip(non_key_cols, quote_identifiers(non_key_cols))
    ]
    return (
        group_by_key(versions_df, keys)
        .agg(
            expr("sum(_copies) AS n_rows"),
            expr("count(*) AS n_versions"),
            concat_ws(",", *differing_cols).alias("differing"),
        )
        .filter("n_versions > 1")
        .select(*quote_identifiers(keys), "n_rows", "n_versions", "differing")
    )


def top_duplicate_keys(
    df: DataFrame, limit: int = 100, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return the ``limit`` most duplicated keys, ranked from 1. Ties break by key, nulls last."""
    key_cols = quote_identifiers(keys)
    order = [desc("n_rows"), *map(asc_nulls_last, key_cols)]
    duplicates_df = (
        df.groupBy(*key_cols).agg(expr("count(*) AS n_rows")).filter("n_rows > 1")
    )
    # Each task computes a local top-N, so the window sees only ``limit`` rows.
    top_df = duplicates_df.orderBy(*order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("rank"), *key_cols, "n_rows"
    )


def find_hash_collisions(
    df: DataFrame,
    scores: DataFrame,
    join_key: str = "hash",
    keys: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Return join keys shared by different pairs, which would receive each other's scores."""
    join_col = quote_identifier(join_key)
    pair_counts = (
        df.groupBy(join_col, *quote_identifiers(keys))
        .agg(expr("count(*) AS _copies"))
        .select(join_col, "_copies")
    )
    # Score rows feed the same aggregation and are identified by a null ``_copies``.
    return (
        union_by_name([pair_counts, scores.select(join_col)])
        .filter(f"{join_col} IS NOT NULL")
        .groupBy(join_col)
        .agg(
            expr("count(_copies) AS n_pairs"),
            expr("sum(_copies) AS n_rows"),
            expr("count_if(_copies IS NULL) AS n_scores"),
        )
        .filter("n_pairs > 1")
    )


def approx_distinct_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return exact row and approximate distinct key counts per table, and overall as ``merged``.

    Each table is read once and only sketches are shuffled; their union gives the merged estimate.
    """
    hashed = {
        name: df.select(fingerprint(keys).alias("key")) for name, df in tables.items()
    }
    agg_exprs = [
        f"hll_sketch_agg(key, {SKETCH_PRECISION}) AS sketch",
        "count(*) AS n_rows",
    ]
    sketches = {name: df.selectExpr(*agg_exprs) for name, df in hashed.items()}
    return (
        union_with_source_label(sketches)
        .selectExpr("explode(array(origin, 'merged')) AS scope", "n_rows", "sketch")
        .groupBy("scope")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_pairs"),
        )
    )
