"""Entity resolution for misspelled, former or unknown asset names."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.fuzzy import find_nearest_matches
from kronefolio.operators.graph import connected_components
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.shipping import register_pickle_by_value
from kronefolio.operators.sizing import coalesce_to_cores
from kronefolio.sinks.scratch import materialize

register_pickle_by_value(__name__)


def suggest_asset_names(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Suggest the closest known name, within edit distance 2, for each traded name missing from ``assets``.

    Matching normalizes case, whitespace and Unicode composition. Ties go to the name that sorts first.
    """
    names = (
        coalesce_to_cores(trades.selectExpr("asset_name", "false AS listed"))
        .unionByName(assets.selectExpr("asset_name", "true AS listed"))
        .where("asset_name IS NOT NULL")
        .groupBy("asset_name")
        .agg(F.bool_or("listed").alias("listed"), F.count("*").alias("trade_count"))
        .orderBy("asset_name")
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumn("text", F.pandas_udf(_normalize_names, "string")("asset_name"))
    )
    names = materialize(names, "names")
    unknown = names.where("NOT listed").drop("rank")
    known = names.where("listed")
    matches = find_nearest_matches(unknown, known).join(
        known.selectExpr("rank", "asset_name AS suggested_name"), "rank"
    )
    return unknown.join(matches, "text", "left").selectExpr(
        "asset_name", "trade_count", "suggested_name", "distance"
    )


def asset_identity_groups(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Group asset names and symbols into connected components, linking those that appear in the same row.

    Return each label with its component's minimum name and symbol, and its name and symbol counts.
    """
    pairs = (
        trades.select("asset_name", "asset_id")
        .union(assets.select("asset_name", "asset_id"))
        .distinct()
    )
    # Prefix node IDs by type so that a name and a symbol with the same text do not collide.
    edges = materialize(
        pairs.selectExpr(
            "concat('n', asset_name) AS src", "concat('i', asset_id) AS dst"
        ),
        "pairs",
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").dropna().distinct()
    labels = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "IF(startswith(node, 'n'), 'name', 'id') AS kind",
        "substr(node, 2) AS label",
        "coalesce(component, node) AS component",
    )
    labels = materialize(labels, "labels")
    component_stats = labels.groupBy("component").agg(
        F.expr("min(label) FILTER (WHERE kind = 'name') AS group_name"),
        F.expr("min(label) FILTER (WHERE kind = 'id') AS group_symbol"),
        F.expr("count_if(kind = 'name') AS name_count"),
        F.expr("count_if(kind = 'id') AS id_count"),
    )
    return skewed_join(labels, component_stats, ["component"]).drop("component")


def _normalize_names(names: pd.Series) -> pd.Series:
    """Normalize names to NFC, lowercase them and collapse whitespace.

    Spark has no built-in Unicode normalization, so this step runs in Python, once per distinct name.
    """
    return names.map(
        lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split())
    )
