"""Predict a customer's sales territory from the states of its addresses.

The model uses smoothed counts. For a given set of states, a territory's score is the number of its training
customers with exactly that set. One pseudo-count is then distributed across territories by per-state votes,
where each state votes in proportion to its own customers' territories. Frequent sets are therefore driven by
their exact counts, while rare and unseen sets back off to the per-state distributions. Confidence is the top
territory's share of the total score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.rows import coalesce_to_zero
from tarn.operators.joins import lookup_join
from tarn.storage.scratch import Scratch

# Weight of the global prior, which votes as one extra state. It decides when none of the states was seen in training.
PRIOR_WEIGHT = 0.01


def customer_states(
    customers: DataFrame, customer_addresses: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return `known_territoryid` and the sorted `states` array for each customer with at least one state.

    The array size is bounded by the number of address table partitions, however many addresses a customer has.
    """
    address_states = (
        addresses.select("addressid", "stateprovinceid").dropna().distinct()
    )
    customer_state_pairs = customer_addresses.join(address_states, "addressid").select(
        "customerid", "stateprovinceid"
    )
    state_sets = customer_state_pairs.groupBy("customerid").agg(
        F.sort_array(F.collect_set("stateprovinceid")).alias("states")
    )
    known_territories = customers.groupBy("customerid").agg(
        F.max("territoryid").alias("known_territoryid")
    )
    return known_territories.join(state_sets, "customerid")


def train(examples: DataFrame) -> DataFrame:
    """Fit the model by counting `customers` for each combination of `states` and `territoryid`."""
    labeled_df = examples.select(
        "states", F.col("known_territoryid").alias("territoryid")
    ).dropna()
    return labeled_df.groupBy("states", "territoryid").agg(
        F.count("*").alias("customers")
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `predicted_territoryid` and `confidence`, which are null only if the model is empty.

    Each distinct set of states is scored once. Each window partition holds one row per territory.
    """
    exploded_state = F.explode(F.array_append("states", F.lit(None))).alias("state")
    by_state = model.select(exploded_state, "territoryid", "customers").groupBy(
        "state", "territoryid"
    )
    share = F.sum("customers") / F.sum(F.sum("customers")).over(
        Window.partitionBy("state")
    )
    weight = F.when(F.col("state").isNull(), PRIOR_WEIGHT).otherwise(1.0)
    votes = by_state.agg((share * weight).alias("vote")).withColumnRenamed(
        "state", "voter"
    )

    states_to_score = (
        examples.select("states").distinct().select("states", exploded_state)
    )
    vote_totals = (
        states_to_score.join(votes, F.col("state").eqNullSafe(F.col("voter")))
        .select("states", "territoryid", "vote")
        .unionByName(model, allowMissingColumns=True)
        .groupBy("states", "territoryid")
        .agg(
            F.sum("vote").alias("vote"),
            coalesce_to_zero(F.sum("customers")).alias("customers"),
        )
    )
    score = F.col("customers") + F.col("vote") / F.sum("vote").over(
        Window.partitionBy("states")
    )
    # Cast to decimal so that floating-point summation order cannot decide a tie.
    scores = vote_totals.withColumn("points", score.cast("decimal(24,9)"))
    predictions = scores.groupBy("states").agg(
        F.max(F.struct("points", "territoryid"))["territoryid"].alias(
            "predicted_territoryid"
        ),
        (F.max("points").cast("double") / F.sum("points").cast("double")).alias(
            "confidence"
        ),
    )
    return lookup_join(examples, predictions, ["states"], "left")


def propose_territories(
    customers: DataFrame,
    customer_addresses: DataFrame,
    addresses: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Train on customers with a known territory and predict for all. `scratch` must outlive the result."""
    examples = scratch.keep(customer_states(customers, customer_addresses, addresses))
    return predict(train(examples), examples).drop("states")
