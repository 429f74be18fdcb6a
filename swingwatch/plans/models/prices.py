"""Expected claim price model: a base price multiplied by one factor per dimension.

The model is a table of effects on the log price, one row per dimension and key. Account and
provider cardinality grows with the business, so the model is fitted with aggregations and applied
with joins, and never has to fit in one machine's memory.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.dates import utc_midnight
from swingwatch.functions.measures import ratio
from swingwatch.operators.joins import lookup_join
from swingwatch.operators.periods import sum_by_keys
from swingwatch.plans.warehouse import get_latest_claim_versions
from swingwatch.run_dates import DEFAULT_RUN_DATE, month_start
from swingwatch.sources.schemas import FACT_TABLE
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.stored import StoredTable
from swingwatch.sources.tables import Source, read_table

# Effects are fitted in stages, each on the residuals of the earlier ones. Correlated keys are in
# different stages. "base" is a constant key that acts as the intercept. The received date is
# excluded because new claims never fall on a date seen in training.
CODE_STAGES = (
    ("base",),
    ("dimservicetypecategorykey",),
    ("dimnetworkkey", "dimdiscountmethodkey", "dimproductkey"),
    ("dimclaimtypekey", "dimclaimstatuskey", "dimclaimeligiblekey"),
)
PARTY_STAGES = (("dimproviderkey",), ("dimclientkey",))

# Shrinkage prior: each key is treated as having this many extra claims with zero residual.
PRIOR_CLAIMS = 10

# Log prices are fixed-point integers (millionths), so sums do not depend on the order of addition.
LOG_SCALE = 1_000_000


def expected_claim_amount(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    scored_months: int = 3,
) -> DataFrame:
    """Return each recent claim's expected unit amount and its actual-to-expected ``ratio``.

    Claims loaded in the last ``scored_months``, including the current month, are scored by a model
    trained on all earlier claims. The model is written to the output folder.
    """
    keys = _flatten_stage_keys(CODE_STAGES + PARTY_STAGES)
    is_priced = (F.col("cmallowed") > 0) & (F.col("claimcount") > 0)
    is_training = F.col("loadedat") < utc_midnight(
        month_start(run_date, 1 - scored_months)
    )
    claims = get_latest_claim_versions(read_table(spark, source, FACT_TABLE)).where(
        is_priced
    )
    features = materialize(
        claims.withColumn("base", F.lit(0).cast("bigint")).select(
            "claimkey",
            *keys,
            ratio("cmallowed", "claimcount").alias("unit_amount"),
            is_training.alias("is_training"),
        )
    )
    path = resolve_output_folder(spark, output, "expected_claim_amount")
    model = StoredTable(spark, path, "dimension", rebalance=False)
    model.replace(_fit_price_model(features.where("is_training")))
    # Read each dimension separately so Spark does not estimate small ones at the full model's size.
    scored = _with_effect(
        features.where("NOT is_training"), {key: model.read([key]) for key in keys}
    )
    expected = F.exp(F.col("effect") / LOG_SCALE).alias("expected")
    predictions = scored.select("claimkey", "unit_amount", expected)
    return predictions.withColumn("ratio", ratio("unit_amount", "expected"))


def _fit_price_model(claims: DataFrame) -> DataFrame:
    """Fit the ``effect`` of each ``dimension`` and ``key`` on the log of ``unit_amount``."""
    log_price = F.rint(F.ln("unit_amount") * LOG_SCALE).cast("bigint")
    samples = claims.withColumns({"weight": F.lit(1), "unexplained": log_price})
    code_effects = _fit_stages(samples, CODE_STAGES)
    return code_effects.union(
        _fit_stages(
            _compute_residuals(samples, code_effects, _flatten_stage_keys(CODE_STAGES)),
            PARTY_STAGES,
        )
    )


def _fit_stages(samples: DataFrame, stages: Sequence[Sequence[str]]) -> DataFrame:
    """Fit the stages in order, scanning the samples once to pre-aggregate by all stage keys."""
    aggregated = materialize(
        sum_by_keys(samples, _flatten_stage_keys(stages), ["weight", "unexplained"])
    )
    effects = []
    for keys in stages:
        weight = F.sum("weight") + (0 if "base" in keys else PRIOR_CLAIMS)
        stage_effects = (
            aggregated.unpivot(
                ["weight", "unexplained"], list(keys), "dimension", "key"
            )
            .where(F.isnotnull("key"))
            .groupBy("dimension", "key")
            .agg(F.rint(F.sum("unexplained") / weight).cast("bigint").alias("effect"))
        )
        effects.append(materialize(stage_effects))
        aggregated = _compute_residuals(aggregated, effects[-1], keys)
    return reduce(DataFrame.union, effects)


def _compute_residuals(
    samples: DataFrame, model: DataFrame, keys: Sequence[str]
) -> DataFrame:
    residual = F.col("unexplained") - F.col("weight") * F.col("effect")
    scored = _with_effect(samples, dict.fromkeys(keys, model))
    return scored.withColumn("unexplained", residual).drop("effect")


def _with_effect(df: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Add the total ``effect`` of the keys in ``models``. Null or unseen values contribute zero."""
    joined = df
    for key, model in models.items():
        dimension_model = model.where(F.col("dimension") == key)
        effects = dimension_model.selectExpr(f"key AS {key}", f"effect AS of_{key}")
        joined = lookup_join(
            joined, effects, key, "left", spread_by=df.columns, origin=df
        )
    effect = sum(F.coalesce(f"of_{key}", F.lit(0)) for key in models)
    return joined.select(*df.columns, effect.alias("effect"))


def _flatten_stage_keys(stages: Sequence[Sequence[str]]) -> list[str]:
    return [key for stage in stages for key in stage]
