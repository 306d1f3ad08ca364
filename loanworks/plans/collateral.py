"""Pledged collateral: is each secured loan covered, and which borrowers depend on the same assets?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.functions.money import money_exact
from loanworks.operators.components import connected_components
from loanworks.operators.skew import skew_join
from loanworks.operators.versions import current_applications
from loanworks.plans.lifecycle import clean_application_decisions
from loanworks.policy import APPROVED
from loanworks.sources.tables import LoanTables

MAX_LOAN_TO_VALUE = 0.80


def asset_values(pledges: DataFrame) -> DataFrame:
    """Each asset's value at its latest appraisal, the lowest if several share that time."""
    appraised = pledges.where("asset_id is not null and appraised_value is not null and not isnan(appraised_value)")
    latest = F.max(F.struct("appraised_at", (-F.col("appraised_value")).alias("negated")))
    return appraised.groupBy("asset_id").agg((-latest["negated"]).alias("value"))


def _pledged(pledges: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct pairs of application and asset, with the columns of the application."""
    pairs = pledges.where("application_id is not null and asset_id is not null").select("application_id", "asset_id").distinct()
    return pairs.join(applications, "application_id")


def _approved(tables: LoanTables) -> DataFrame:
    decided = clean_application_decisions(tables).where(F.col("decision") == APPROVED)
    return decided.select("application_id").distinct().withColumn("approved", F.lit(True))


def loan_to_value_check(tables: LoanTables, pledges: DataFrame, limit: float = MAX_LOAN_TO_VALUE) -> DataFrame:
    """Every application with collateral: its loan-to-value ratio, and whether that is within ``limit``.

    An asset counts in full for each application that pledges it;
    ``shared_assets`` tells how many of them others pledge too. Without a loan
    amount or a positive value there is no ratio, and the limit is not kept.
    """
    current = current_applications(tables).select("application_id", "loan_amount")
    pledged = _pledged(pledges, current)
    assets = pledged.groupBy("asset_id").agg(F.count("*").alias("pledgers")).join(asset_values(pledges), "asset_id", "left")
    covered = (
        skew_join(assets, pledged.select("asset_id", "application_id", "loan_amount"), "asset_id")
        .groupBy("application_id")
        .agg(
            F.first("loan_amount").alias("loan_amount"),
            F.coalesce(F.sum(money_exact("value")).cast("double"), F.lit(0.0)).alias("collateral_value"),
            F.count_if(F.col("pledgers") > 1).alias("shared_assets"),
        )
    )
    ratio = F.when(F.col("collateral_value") > 0, F.col("loan_amount") / F.col("collateral_value"))
    return covered.withColumn("ltv_ratio", ratio).join(_approved(tables), "application_id", "left").select(
        "application_id",
        "loan_amount",
        "collateral_value",
        "shared_assets",
        "ltv_ratio",
        F.coalesce(F.col("ltv_ratio") <= limit, F.lit(False)).alias("within_limit"),
        F.coalesce("approved", F.lit(False)).alias("approved"),
    )


def connected_borrower_exposure(spark: SparkSession, tables: LoanTables, pledges: DataFrame) -> DataFrame:
    """Each customer's group of borrowers tied by shared collateral, with the group's approved money and collateral.

    Customers who pledge the same asset are tied to the smallest of them, so an
    asset with very many pledgers gives one link per customer and not one per pair.
    """
    applications = current_applications(tables).where("customer_id is not null").select("application_id", "customer_id", "loan_amount")
    owners = _pledged(pledges, applications).select("asset_id", "customer_id").distinct()
    first = owners.groupBy("asset_id").agg(F.min("customer_id").alias("first_id"))
    links = skew_join(first, owners, "asset_id").select(F.col("customer_id").alias("a"), F.col("first_id").alias("b"))
    members = connected_components(spark, links)

    def grouped(rows: DataFrame, customer: str) -> DataFrame:
        found = rows.join(members, F.col(customer) == members.id, "left")
        return found.withColumn("group_id", F.coalesce("component", customer)).drop("id", "component")

    lent = F.when(F.col("approved"), money_exact("loan_amount"))
    customers = applications.join(_approved(tables), "application_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("applications"), F.sum(lent).alias("lent")
    )
    customers = grouped(customers, "customer_id")
    groups = customers.groupBy("group_id").agg(
        F.count("*").alias("group_customers"),
        F.sum("applications").alias("group_applications"),
        F.coalesce(F.sum("lent").cast("double"), F.lit(0.0)).alias("group_approved_amount"),
    )
    # All who pledge an asset are in one group, so its first pledger tells which.
    secured = grouped(first.join(asset_values(pledges), "asset_id"), "first_id").groupBy("group_id").agg(
        F.sum(money_exact("value")).cast("double").alias("secured")
    )
    groups = groups.join(secured, "group_id", "left").withColumn("group_collateral_value", F.coalesce("secured", F.lit(0.0))).drop("secured")
    return skew_join(groups, customers.select("group_id", "customer_id"), "group_id").select(
        "customer_id", "group_id", "group_customers", "group_applications", "group_approved_amount", "group_collateral_value"
    )
