"""What each cohort user was and did before they entered an experiment.

Nothing at or after a user's first valid visit counts, so the table can adjust a lift
for differences between users, or find those to target, without looking ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.operators.cohort import COHORT_CTE
from splitscope.operators.segments import normalized_country
from splitscope.spec import DEFAULT_SPEC, ExperimentSpec


def exposure_profiles(
    cohort: DataFrame, visits: DataFrame, purchases: DataFrame, visitors: DataFrame, spec: ExperimentSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per cohort user with an id and a visit time, with earlier visits, conversions and purchases, and the profile.

    Visits are first reduced to one row per user and visit id, then matched with the user's
    few cohort rows and counted before the next shuffle; adaptive execution can split a
    user with very many visits over several tasks.
    """
    keys = [spec.experiment, spec.user]
    users = cohort.where(F.col(spec.user).isNotNull() & F.col(spec.ts).isNotNull()).select(*keys, spec.arm, F.col(spec.ts).alias("exposed_at"))
    exposed = F.col("exposed_at")

    once = visits.where(F.col(spec.user).isNotNull()).groupBy(spec.user, spec.visit_id).agg(
        F.min(spec.ts).alias("seen"), F.min(F.when(F.col(spec.outcome) == 1, F.col(spec.ts))).alias("won"))
    seen = users.select(*keys, "exposed_at").join(once, spec.user).where(F.col("seen") < exposed).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("prior_visits"), F.count_if(F.col("won") < exposed).alias("prior_conversions"))

    order = F.coalesce(F.col("amount_cents") >= 0, F.lit(True))
    bought = purchases.select(F.col("user_id").alias(spec.user), "purchased_at", "amount_cents")
    bought = users.select(*keys, "exposed_at").join(bought, spec.user).where(F.col("purchased_at") < exposed).groupBy(*keys).agg(
        F.count_if(order).alias("prior_orders"), F.max(F.when(order, F.col("purchased_at"))).alias("last_order"),
        F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("prior_net_cents"))

    profile = visitors.select(F.col("user_id").alias(spec.user), "signup_ts", normalized_country().alias("country"), "device")
    found = users.join(seen, keys, "left").join(bought, keys, "left").join(profile, spec.user, "left")
    return found.select(
        *keys, spec.arm, "exposed_at",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("prior_visits", "prior_conversions", "prior_orders", "prior_net_cents")],
        F.timestamp_diff("DAY", F.col("last_order"), exposed).alias("days_since_order"),
        F.when(F.col("signup_ts") <= exposed, F.timestamp_diff("DAY", F.col("signup_ts"), exposed)).alias("account_age_days"),
        "country", "device").select(
        *keys, spec.arm, "exposed_at", "prior_visits", "prior_conversions", "prior_orders", "prior_net_cents",
        "days_since_order", "account_age_days", "country", "device")


# Reference SQL (DuckDB dialect) over ``visits``, ``purchases`` and ``visitors``.

EXPOSURE_PROFILES_SQL = COHORT_CTE + r""", users AS (
    SELECT experiment_id, user_id, group_name, timestamp AS t FROM cohort WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), seen AS (
    SELECT u.experiment_id, u.user_id, count(DISTINCT v.visit_id) AS prior_visits,
           count(DISTINCT v.visit_id) FILTER (WHERE v.converted = 1) AS prior_conversions
    FROM users u JOIN visits v ON v.user_id = u.user_id AND v.timestamp < u.t GROUP BY ALL
), bought AS (
    SELECT u.experiment_id, u.user_id, count(*) FILTER (WHERE coalesce(p.amount_cents, 0) >= 0) AS prior_orders,
           CAST(coalesce(sum(p.amount_cents), 0) AS BIGINT) AS prior_net_cents,
           max(p.purchased_at) FILTER (WHERE coalesce(p.amount_cents, 0) >= 0) AS last_order
    FROM users u JOIN purchases p ON p.user_id = u.user_id AND p.purchased_at < u.t GROUP BY ALL
)
SELECT u.experiment_id, u.user_id, u.group_name, u.t AS exposed_at, coalesce(prior_visits, 0) AS prior_visits,
       coalesce(prior_conversions, 0) AS prior_conversions, coalesce(prior_orders, 0) AS prior_orders,
       coalesce(prior_net_cents, 0) AS prior_net_cents, (epoch_us(u.t) - epoch_us(last_order)) // 86400000000 AS days_since_order,
       CASE WHEN w.signup_ts <= u.t THEN (epoch_us(u.t) - epoch_us(w.signup_ts)) // 86400000000 END AS account_age_days,
       upper(regexp_replace(w.country, '^\s+|\s+$', '', 'g')) AS country, w.device
FROM users u LEFT JOIN seen s ON s.experiment_id = u.experiment_id AND s.user_id = u.user_id
             LEFT JOIN bought b ON b.experiment_id = u.experiment_id AND b.user_id = u.user_id
             LEFT JOIN visitors w ON w.user_id = u.user_id"""
