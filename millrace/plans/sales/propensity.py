"""Prime membership propensity scores for loyalty cards."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.functions.text import ascii_upper
from millrace.functions.times import HOUR, from_epoch_millis, time_bucket_index
from millrace.operators.training import (
    feature_vector,
    repartition_deterministically,
    signed_log,
)
from millrace.plans.invoices.payloads import (
    CARD,
    HOME_DELIVERY,
    ITEMS,
    current_invoices,
    sale_date,
    sum_over_items,
)
from millrace.sources.files import read_table

# Cards whose numbers end in these digits are held out of training for model evaluation.
HOLDOUT_CARD_SUFFIXES = ("0", "5")


def _build_invoice_features() -> dict[str, Column]:
    """Build the per-invoice feature expressions. Customer type and card number are excluded."""
    items = F.col(ITEMS)
    line_count = F.array_size(items)
    return {
        "amount": signed_log(F.abs("TotalAmount")),
        "is_return": F.col("TotalAmount") < 0,
        "lines": signed_log(line_count),
        "units_per_line": F.try_divide(
            sum_over_items(items, lambda item: F.abs(signed_log(item["ItemQty"]))),
            line_count,
        ),
        "price_level": F.try_divide(
            sum_over_items(items, lambda item: signed_log(item["ItemPrice"])),
            line_count,
        ),
        "pays_by_card": ascii_upper("PaymentMethod") == "CARD",
        "is_delivered": F.col("DeliveryType") == HOME_DELIVERY,
        "on_weekend": F.weekday(sale_date()) >= 5,
        "hour_of_day": F.pmod(
            time_bucket_index(from_epoch_millis(F.col("CreatedTime")), HOUR), F.lit(24)
        ),
    }


def score_prime_propensity(messages: DataFrame) -> DataFrame:
    """Predict each card's probability of prime membership by logistic regression on its averaged invoice features."""
    header_fields = (
        CARD,
        "CustomerType",
        "CreatedTime",
        "TotalAmount",
        "PaymentMethod",
        "DeliveryType",
    )
    invoices = current_invoices(
        messages, *header_fields, f"{ITEMS}.ItemQty", f"{ITEMS}.ItemPrice"
    ).dropna(subset=CARD)
    invoice_features = _build_invoice_features()
    is_training = ~F.col("held_out")
    cards, train_stats = storage.stage_with_metrics(
        invoices.groupBy(CARD).agg(
            F.bool_or(F.col("CustomerType").eqNullSafe("PRIME")).alias("is_prime"),
            F.substring(CARD, -1, 1).isin(*HOLDOUT_CARD_SUFFIXES).alias("held_out"),
            *(
                F.avg(feature.cast("double")).alias(name)
                for name, feature in invoice_features.items()
            ),
        ),
        examples=F.count_if(is_training),
        primes=F.count_if(is_training & F.col("is_prime")),
        **{name: F.avg(F.when(is_training, F.col(name))) for name in invoice_features},
    )
    if train_stats["primes"] in (0, train_stats["examples"]):
        fallback_score = (
            train_stats["primes"] / train_stats["examples"]
            if train_stats["examples"]
            else 0.5
        )
        return cards.select(
            CARD, "is_prime", "held_out", F.lit(fallback_score).alias("score")
        )

    # Impute missing features with the training set mean.
    features = [
        F.coalesce(name, F.lit(train_stats[name] or 0.0)) for name in invoice_features
    ]
    training_set = cards.where(is_training).select(
        CARD, feature_vector(features), F.expr("double(is_prime) AS label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(
        repartition_deterministically(training_set, [CARD], train_stats["examples"])
    )
    log_odds = model.intercept + sum(
        x * weight for x, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return cards.select(
        CARD, "is_prime", "held_out", (1 / (1 + F.exp(-log_odds))).alias("score")
    )


@command
def prime_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card's prime membership propensity, for targeting membership offers."""
    return score_prime_propensity(read_table(spark, data_dir, "invoice_messages"))
