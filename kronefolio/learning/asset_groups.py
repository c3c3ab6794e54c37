"""Predict an asset's main group from the tokens in its name using naive Bayes.

The model is a table of counts, so leave-one-out prediction only requires subtracting a name's own counts. Each name
is scored by a model trained on all other names, which makes the prediction an independent check on its label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.joins import lookup, skewed_join
from kronefolio.sinks.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# An empty token is added to every name to carry the class prior (the group's share of all labelled names).
_WILDCARD = ""


def predict_asset_group(
    assets: DataFrame, trades: DataFrame, prior_weight: float = 8.0
) -> DataFrame:
    """Return a ``predicted_group`` and its ``confidence`` for every listed or traded asset name.

    ``known_group`` is set when all of a name's entries agree on the group. Each token's group distribution is
    smoothed towards the class prior with a pseudocount of ``prior_weight``, so rare tokens have little influence.
    """
    names = materialize(_labelled_names(assets, trades), "named-groups")
    tokens = F.array_union(
        F.regexp_extract_all(F.lower("asset_name"), F.lit(_WORD_PATTERN), 0),
        F.array(F.lit(_WILDCARD)),
    )
    name_tokens = names.withColumn("word", F.explode(tokens))

    labelled = names.filter("known_group IS NOT NULL")
    group_sizes = labelled.groupBy(F.col("known_group").alias("group")).agg(
        F.count("*").alias("group_names")
    )
    token_counts = name_tokens.groupBy("word", F.col("known_group").alias("group")).agg(
        F.count("*").alias("word_names")
    )
    model = materialize(
        lookup(token_counts, group_sizes, ["group"], "inner"), "word-counts"
    )

    held_out_count = F.expr("int(known_group <=> group)")
    training_size = labelled.select(F.count("*")).scalar() - F.expr(
        "int(known_group IS NOT NULL)"
    )
    prior = F.nullif(
        F.try_divide(F.col("group_names") - held_out_count, training_size), F.lit(0.0)
    )
    log_lift = F.log1p(
        (F.col("word_names") - held_out_count) / (F.col("prior") * prior_weight)
    )
    # Decimal sums do not depend on row order, which keeps ties and confidences deterministic.
    token_score = (
        F.when(F.col("word") == _WILDCARD, F.log("prior"))
        .otherwise(log_lift)
        .cast("decimal(8, 6)")
    )
    ranked = (
        skewed_join(name_tokens, model, ["word"])
        .withColumn("prior", prior)
        .groupBy("asset_name", "known_group", "group")
        .agg(F.sum(token_score).cast("double").alias("score"))
        .groupBy("asset_name", "known_group")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(score, group)) FILTER (WHERE score IS NOT NULL), false) AS groups"
            )
        )
    )
    return ranked.selectExpr(
        "asset_name",
        "known_group",
        "get(groups, 0).group AS predicted_group",
        "try_divide(1, aggregate(groups.score, 0d, (odds, each) -> odds + exp(each - groups[0].score))) AS confidence",
    )


def _labelled_names(assets: DataFrame, trades: DataFrame) -> DataFrame:
    traded_names = trades.select("asset_name").distinct()
    return (
        assets.select("asset_name", "main_group")
        .unionByName(traded_names, allowMissingColumns=True)
        .filter("asset_name IS NOT NULL")
        .groupBy("asset_name")
        .agg(
            F.expr(
                "IF(min(main_group) = max(main_group), min(main_group), NULL) AS known_group"
            )
        )
    )
