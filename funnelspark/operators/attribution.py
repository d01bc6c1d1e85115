"""Multi-touch attribution of won revenue to channels.

All rule-based models come from one journey summary (`prepare.journey_cells`): every cell carries the
weight each model gives it, the weights are stacked into (model, weight) rows, and a single grouped
aggregate produces revenue and converted contacts per (channel, model). Spark plans it as
scan → de-duplicate (shuffle on touch id) → cells (partial aggregate) → join with won deals →
per-deal window over the compact cells → final aggregate per channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark import settings
from funnelspark.functions.numeric import ratio, rounded
from funnelspark.operators import prepare

RULE_WEIGHTS = {
    "first_touch": "w_first",
    "last_touch": "w_last",
    "linear": "w_linear",
    "time_decay": "w_decay",
    "position_based": "w_position",
}
CREDIT_SCHEMA = "channel string, attributed_revenue double, conversions bigint, model string"
FEATURES = ("touch_count", "distinct_channels", "paid_search", "events", "webinar", "email")


def channel_journeys(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                     post_conversion: str = "clamp", half_life: float = settings.HALF_LIFE_DAYS,
                     position_weights: Sequence[float] = settings.POSITION_WEIGHTS) -> DataFrame:
    """Weighted (deal, channel, day) cells of every won journey."""
    deals = prepare.won_deals(contacts, opportunities)
    touches = prepare.touches_of(deals, touchpoints)
    return prepare.journey_cells(deals, touches, ("channel",), half_life=half_life,
                                 post_conversion=post_conversion, position_weights=position_weights)


def credit_by_channel(cells: DataFrame, models: Sequence[str] = tuple(RULE_WEIGHTS)) -> DataFrame:
    """Revenue and converted contacts per (channel, model) from weighted cells.

    conversions counts distinct contacts with a touch of the channel that has nonzero weight; channels
    with no such touch under a model are absent from that model's rows.
    """
    stacked = cells.select(
        "channel", "contact_id", "amount",
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(RULE_WEIGHTS[m]).alias("w"))
                           for m in models])))
    return (stacked.filter(F.col("w") > 0)
            .groupBy("channel", "model")
            .agg(F.sum(F.col("amount") * F.col("w")).alias("attributed_revenue"),
                 F.count_distinct("contact_id").alias("conversions"))
            .select("channel", "attributed_revenue", "conversions", "model"))


def _rule_model(model: str, contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                half_life: float = settings.HALF_LIFE_DAYS) -> DataFrame:
    cells = channel_journeys(contacts, opportunities, touchpoints, half_life=half_life)
    return credit_by_channel(cells, [model])


def first_touch(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Each won deal's whole amount to the channel of its first touch."""
    return _rule_model("first_touch", contacts, opportunities, touchpoints)


def last_touch(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Each won deal's whole amount to the channel of its last touch, even one after conversion."""
    return _rule_model("last_touch", contacts, opportunities, touchpoints)


def linear(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Each of a journey's n touches gets 1/n of the deal."""
    return _rule_model("linear", contacts, opportunities, touchpoints)


def time_decay(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
               half_life: float = settings.HALF_LIFE_DAYS) -> DataFrame:
    """Weights halve every `half_life` days before conversion; later touches count as age 0."""
    return _rule_model("time_decay", contacts, opportunities, touchpoints, half_life)


def position_based(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                   weights: Sequence[float] = settings.POSITION_WEIGHTS) -> DataFrame:
    """By default 40 % each to first and last touch, 20 % spread over the middle (1 and 2 touches split evenly)."""
    cells = channel_journeys(contacts, opportunities, touchpoints, position_weights=weights)
    return credit_by_channel(cells, ["position_based"])


def rule_based_models(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """The five rule-based models' channel credit in one pass over the journeys."""
    return credit_by_channel(channel_journeys(contacts, opportunities, touchpoints))


def time_decay_pre_conversion(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                              half_life: float = settings.HALF_LIFE_DAYS) -> DataFrame:
    """Time decay over touches on or before the conversion day only."""
    cells = channel_journeys(contacts, opportunities, touchpoints, post_conversion="exclude",
                             half_life=half_life)
    return (cells.groupBy("channel")
            .agg(rounded(F.sum("w_decay"), 4).alias("weight_sum"),
                 rounded(F.sum(F.col("amount") * F.col("w_decay")), 0).alias("attributed_revenue"),
                 F.count_distinct("contact_id").alias("contacts")))


def first_last_touch(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """First- and last-touch revenue and deal counts side by side, 0 where a channel gets none."""
    cells = channel_journeys(contacts, opportunities, touchpoints)
    return (cells.groupBy("channel")
            .agg(F.sum(F.when(F.col("has_first"), F.col("amount")).otherwise(0.0)).alias("ft_revenue"),
                 F.sum(F.col("has_first").cast("long")).alias("ft_conversions"),
                 F.sum(F.when(F.col("has_last"), F.col("amount")).otherwise(0.0)).alias("lt_revenue"),
                 F.sum(F.col("has_last").cast("long")).alias("lt_conversions")))


def rule_model_comparison(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                          half_life: float = settings.HALF_LIFE_DAYS) -> DataFrame:
    """Five rule-based models per channel (decay signed), won-journey spend and decay ROAS."""
    cells = channel_journeys(contacts, opportunities, touchpoints, half_life=half_life)

    def rev(weight: str):
        return F.sum(F.col("amount") * F.col(weight))

    j = (cells.groupBy("channel")
         .agg(rev("w_first").alias("first_touch"), rev("w_last").alias("last_touch"),
              rev("w_linear").alias("linear"), rev("w_position").alias("position_based"),
              rev("w_signed").alias("time_decay"), F.sum("cost").alias("spend")))
    return j.select(
        "channel",
        *[rounded(F.coalesce(F.col(m), F.lit(0.0)), 0).alias(m)
          for m in ("first_touch", "last_touch", "linear", "time_decay", "position_based")],
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        rounded(ratio(F.col("time_decay"), F.col("spend")), 2).alias("roas"),
    )


# ------------------------------------------------------------------------------------- data-driven

def conversion_features(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Per touched contact: touch count, distinct channels, four channel flags and the converted label.

    Two grouped aggregates (contact × channel, then contact) instead of a distinct count, so a contact
    with a very long history is combined map-side.
    """
    touches = prepare.distinct_touches(touchpoints)
    per_channel = touches.groupBy("contact_id", "channel").agg(F.count(F.lit(1)).alias("_n"))
    flags = [F.max((F.col("channel") == F.lit(ch)).cast("int")).alias(name)
             for ch, name in zip(settings.REGRESSION_CHANNELS, FEATURES[2:])]
    feats = per_channel.groupBy("contact_id").agg(
        F.sum("_n").alias("touch_count"), F.count(F.lit(1)).alias("distinct_channels"), *flags)
    winners = (opportunities.filter(F.col("closed_won"))
               .select(F.col("primary_contact_id").alias("contact_id")).distinct()
               .withColumn("converted", F.lit(1)))
    return (feats.join(winners, "contact_id", "left")
            .withColumn("converted", F.coalesce(F.col("converted"), F.lit(0)).cast("int"))
            .select("contact_id", "touch_count", "distinct_channels", *FEATURES[2:], "converted"))


def _double(v: float) -> str:
    return f"{float(v)!r}D"


def _penalised_loss_terms(combos: DataFrame, beta, intercept: float) -> dict:
    """One grouped pass: log-loss, gradient and Hessian sums of the weighted rows at (beta, intercept).

    The per-row terms (linear predictor, probability, residual, curvature, loss) are projected first
    so the 36 sums only multiply columns; every partition reduces its rows to 36 numbers map-side and
    only those reach the driver. The expressions are SQL text so a pass costs one plan, not hundreds
    of column-building calls.
    """
    x = list(FEATURES)
    eta = " + ".join([_double(intercept)] + [f"{_double(b)} * {c}" for b, c in zip(beta, x)])
    rows = (combos.selectExpr(*x, "label", "weight", f"{eta} AS _eta")
            .selectExpr(*x, "label", "weight", "_eta", "1.0D / (1.0D + exp(-_eta)) AS _p")
            .selectExpr(*x,
                        "weight * (greatest(_eta, 0.0D) + log1p(exp(-abs(_eta))) - label * _eta) AS _loss",
                        "weight * (_p - label) AS _resid",
                        "weight * _p * (1.0D - _p) AS _curv"))
    sums = ["sum(_loss) AS loss", "sum(_resid) AS g_i", "sum(_curv) AS h_ii"]
    sums += [f"sum(_resid * {c}) AS g_{j}" for j, c in enumerate(x)]
    sums += [f"sum(_curv * {c}) AS h_i{j}" for j, c in enumerate(x)]
    sums += [f"sum(_curv * {x[j]} * {x[k]}) AS h_{j}_{k}" for j in range(len(x)) for k in range(j, len(x))]
    return rows.selectExpr(*sums).first().asDict()


def fit_conversion_model(features: DataFrame, max_iter: int = 100, tol: float = 1e-6):
    """Logistic regression of `converted` on the six unscaled features, or None with one label class.

    Minimises the summed log-loss plus 0.5 × ‖β‖² with a free intercept — a strictly convex objective
    with one optimum — by damped Newton steps. Each step is one aggregate over the training rows
    returning the loss, gradient and Hessian (a 7 × 7 system solved on the driver); a step that raises
    the loss is halved. Newton converges quadratically: the step that falls under `tol` is applied and
    leaves an error of the order of its square, so the fit stops there. It takes about eight passes
    where a first-order solver needs dozens.

    Rows with equal features and label contribute identical loss terms, so training runs on the
    distinct (features, label) combinations weighted by how many contacts share them. That table is
    bounded by the feature ranges (touch counts × channel counts × four flags × label), not by the
    number of contacts, and is cached for the passes.
    """
    import numpy as np

    combos = (features.groupBy(*FEATURES, "converted").agg(F.count(F.lit(1)).cast("double").alias("weight"))
              .select(*[F.col(c).cast("double").alias(c) for c in FEATURES],
                      F.col("converted").cast("double").alias("label"), "weight")
              .cache())
    k = len(FEATURES)
    theta = np.zeros(k + 1)          # six coefficients, then the intercept
    penalty = np.eye(k + 1)
    penalty[k, k] = 0.0
    try:
        first = _penalised_loss_terms(combos, theta[:k], theta[k])
        if first["h_ii"] is None:
            return None
        # At theta = 0 every probability is 1/2: the curvature sum is rows/4 and the intercept's
        # gradient is rows/2 − positives.
        rows = round(4.0 * first["h_ii"])
        positives = round(rows / 2.0 - first["g_i"])
        if rows == 0 or positives in (0, rows):
            return None
        # Start from the intercept-only optimum, log-odds of the positive share, rather than from zero:
        # Newton then needs fewer steps to reach intercepts far from zero.
        theta[k] = float(np.log(positives / (rows - positives)))
        s = _penalised_loss_terms(combos, theta[:k], theta[k])
        prev_theta, prev_obj, step = None, None, None
        for _ in range(max_iter):
            obj = s["loss"] + 0.5 * float(theta[:k] @ theta[:k])
            if prev_obj is not None and obj > prev_obj + 1e-12 * abs(prev_obj):
                step = step / 2.0        # overshoot: retreat halfway along the last step
                theta = prev_theta - step
                if np.max(np.abs(step)) < tol:
                    theta = prev_theta
                    break
                s = _penalised_loss_terms(combos, theta[:k], theta[k])
                continue
            grad = np.array([s[f"g_{j}"] for j in range(k)] + [s["g_i"]]) + penalty @ theta
            hess = np.zeros((k + 1, k + 1))
            for j in range(k):
                for m in range(j, k):
                    hess[j, m] = hess[m, j] = s[f"h_{j}_{m}"]
                hess[j, k] = hess[k, j] = s[f"h_i{j}"]
            hess[k, k] = s["h_ii"]
            hess += penalty
            step = np.linalg.solve(hess, grad)
            prev_theta, prev_obj = theta, obj
            theta = theta - step
            if np.max(np.abs(step)) < tol:
                break
            s = _penalised_loss_terms(combos, theta[:k], theta[k])
        else:
            raise RuntimeError(f"the conversion model did not converge in {max_iter} steps")
    finally:
        combos.unpersist()
    coefs = {name: float(v) for name, v in zip(FEATURES, theta[:k])}
    coefs["intercept"] = float(theta[k])
    coefs["_positives"] = positives
    return coefs


def conversion_coefficients(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """(feature, coefficient) of the conversion regression; empty with a single label class."""
    spark = contacts.sparkSession
    coefs = fit_conversion_model(conversion_features(contacts, opportunities, touchpoints))
    rows = [] if coefs is None else [(f, coefs[f]) for f in (*FEATURES, "intercept")]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def data_driven(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame,
                coefficients: dict | None = None) -> DataFrame:
    """Split all won revenue and deals over channels by regression scores.

    Paid_Search, Events, Webinar and Email score |coefficient| of their flag, even where no won journey has them;
    every other channel of the won journeys shares what is left of 1. With fewer than ten converted contacts, one label class or a
    zero score total, the result is the time-decay credit under this model's label.

    Channels are normalised to a fixed vocabulary, so the channels of won journeys are at most that
    vocabulary's size. One job gathers them with the won totals; shares are then computed on that
    small table, and the journeys are not read again when the result is consumed.
    """
    spark: SparkSession = contacts.sparkSession
    if coefficients is None:
        coefficients = fit_conversion_model(conversion_features(contacts, opportunities, touchpoints))
    fallback = time_decay(contacts, opportunities, touchpoints).withColumn("model", F.lit("data_driven"))
    if coefficients is None or coefficients.get("_positives", 0) < settings.MIN_POSITIVE_CONVERSIONS:
        return fallback
    named = {ch: abs(coefficients[f]) for ch, f in zip(settings.REGRESSION_CHANNELS, FEATURES[2:])}
    named_total = sum(named.values())

    deals = prepare.won_deals(contacts, opportunities)
    touches = prepare.touches_of(deals, touchpoints).select("contact_id", "channel")
    channels = (touches.join(deals.select("contact_id").distinct(), "contact_id", "left_semi")
                .groupBy("channel").agg(F.count(F.lit(1)).alias("_n")))
    facts = (deals.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
                       F.count(F.lit(1)).alias("deals"))
             .crossJoin(channels.agg(F.sort_array(F.collect_list("channel")).alias("channels")))
             .first())
    present = list(facts["channels"] or [])
    k = len(present)
    rest = max(0.0, 1.0 - named_total) / max(1, k - 4)
    scores = [(ch, named.get(ch, rest)) for ch in sorted({*present, *named})]
    if sum(score for _, score in scores) <= 0:
        return fallback
    scored = spark.createDataFrame(scores, "channel string, score double")
    share = F.col("score") / F.sum("score").over(Window.partitionBy())
    return scored.select(
        "channel",
        rounded(share * F.lit(float(facts["revenue"])), 2).alias("attributed_revenue"),
        rounded(share * F.lit(int(facts["deals"])), 0).cast("long").alias("conversions"),
        F.lit("data_driven").alias("model"))


def all_models(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Channel credit of the six models stacked, each row labelled with its model."""
    return rule_based_models(contacts, opportunities, touchpoints).unionByName(
        data_driven(contacts, opportunities, touchpoints))


def channel_comparison_from(models: DataFrame) -> DataFrame:
    """Channel × model matrix of attributed revenue from stacked model rows (NULL where absent)."""
    return (models.groupBy("channel").pivot("model", list(settings.MODELS))
            .agg(F.first("attributed_revenue"))
            .select("channel", *[F.col(m).cast("double").alias(m) for m in settings.MODELS]))


def channel_comparison(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    return channel_comparison_from(all_models(contacts, opportunities, touchpoints))


def model_agreement_from(models: DataFrame) -> DataFrame:
    """Share of model pairs whose top-3 revenue channel sets are equal.

    Models with the same top-3 set agree pairwise, so with k models sharing a set there are k(k−1)/2
    agreeing pairs, and M models give M(M−1)/2 pairs in all: two small aggregates over the stacked model
    rows instead of pairing models up.
    """
    w = Window.partitionBy("model").orderBy(F.col("attributed_revenue").desc(), F.col("channel"))
    tops = (models.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 3)
            .groupBy("model").agg(F.sort_array(F.collect_list("channel")).alias("top3")))
    groups = tops.groupBy("top3").agg(F.count(F.lit(1)).alias("k"))
    pairs = groups.agg(F.coalesce(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.lit(0)).cast("long").alias("pairs_equal"),
                       F.coalesce(F.sum("k"), F.lit(0)).alias("_m"))
    pairs = pairs.withColumn("pairs", (F.col("_m") * (F.col("_m") - 1) / 2).cast("long"))
    score = F.when(F.col("pairs") == 0, F.lit(1.0)).otherwise(
        rounded(F.col("pairs_equal") / F.col("pairs"), 3))
    return (pairs.select(score.alias("score"), "pairs_equal", "pairs")
            .withColumn("level", F.when(F.col("score") >= 0.8, "high")
                        .when(F.col("score") >= 0.5, "moderate").otherwise("low")))


def model_agreement(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    return model_agreement_from(all_models(contacts, opportunities, touchpoints))


def model_variance_from(matrix: DataFrame, top: int = 3) -> DataFrame:
    """The `top` channels whose revenue varies most across models (sample statistics)."""
    long = matrix.select("channel", F.inline(F.array(*[
        F.struct(F.col(m).alias("v")) for m in settings.MODELS]))).filter(F.col("v").isNotNull())
    stats = long.groupBy("channel").agg(F.var_samp("v").alias("variance"),
                                        F.stddev_samp("v").alias("stddev"), F.avg("v").alias("_mean"))
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("channel"))
    return (stats.withColumn("cv", ratio(F.col("stddev"), F.col("_mean")))
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("channel", "variance", "stddev", "cv", F.col("rank").cast("int")))


def model_variance(contacts: DataFrame, opportunities: DataFrame, touchpoints: DataFrame) -> DataFrame:
    return model_variance_from(channel_comparison(contacts, opportunities, touchpoints))
