"""Models learned from repayment: delinquency risk and calibrated risk weights.

Both use MLlib's logistic regression, which trains with distributed
tree-aggregated gradients on the executors; no rows are collected. Rows are
split into training and held-out sets by a hash of the customer, so the split
is repeatable and all rows of one customer fall on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.operators.history import customer_repayment_profile
from loanworks.operators.versions import latest_credit_pull
from loanworks.operators.skew import skew_join
from loanworks.plans.decisions import applicant_hot_customers, decisions
from loanworks.policy import WORST_HISTORY_POLICY, Policy
from loanworks.session import work_dir
from loanworks.sources.tables import LoanTables

HOLDOUT_BUCKETS = 5
SPLIT_SEED = 17


def holdout_flag(customer) -> F.Column:
    """True for the held-out fifth of customers."""
    c = F.col(customer) if isinstance(customer, str) else customer
    return F.pmod(F.xxhash64(F.lit(SPLIT_SEED), c), F.lit(HOLDOUT_BUCKETS)) == 0


DELINQUENCY_FEATURES = (
    "score_value",
    "score_missing",
    "score_thin_file",
    "score_error",
    "debt_log",
    "debt_missing",
    "bankruptcies_value",
    "bankruptcies_missing",
    "late_payments_value",
    "late_payments_missing",
    "pull_count",
)


def delinquency_training_set(tables: LoanTables) -> DataFrame:
    """One row per customer with bureau features and a serious-delinquency label.

    Customers need a bureau pull and at least one past loan. Bureau codes
    (0 for a thin file, 999 for an error) and NULLs become indicator features
    rather than numbers.
    """
    bureau = latest_credit_pull(tables)
    repayment = customer_repayment_profile(tables).select("customer_id", "delinquent_loans")
    joined = bureau.join(repayment, "customer_id")
    score = F.col("credit_score")
    usable = score.between(1, 998)
    debt = F.col("total_existing_debt")
    return joined.select(
        "customer_id",
        F.when(usable, score.cast("double")).otherwise(F.lit(0.0)).alias("score_value"),
        score.isNull().cast("double").alias("score_missing"),
        (score == 0).cast("double").alias("score_thin_file"),
        (score == 999).cast("double").alias("score_error"),
        F.when(debt.isNull() | F.isnan(debt), F.lit(0.0))
        .otherwise(F.log1p(F.greatest(debt, F.lit(0.0))))
        .alias("debt_log"),
        (debt.isNull() | F.isnan(debt)).cast("double").alias("debt_missing"),
        F.coalesce(F.col("bankruptcies").cast("double"), F.lit(0.0)).alias("bankruptcies_value"),
        F.col("bankruptcies").isNull().cast("double").alias("bankruptcies_missing"),
        F.coalesce(F.col("late_payments_count").cast("double"), F.lit(0.0)).alias("late_payments_value"),
        F.col("late_payments_count").isNull().cast("double").alias("late_payments_missing"),
        F.col("pull_count").cast("double").alias("pull_count"),
        (F.col("delinquent_loans") >= 1).cast("double").alias("label"),
    ).fillna(0.0, subset=["score_thin_file", "score_error"])


def logistic_pipeline(features: Sequence[str], **lr_params) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, **lr_params)
    return Pipeline(stages=[assembler, scaler, lr])


def delinquency_risk_model(tables: LoanTables) -> DataFrame:
    """Each customer's estimated chance of a past loan over 60 days past due.

    Trained on four fifths of the customers; ``holdout`` marks the rest,
    whose predictions measure the model. Columns: customer_id, holdout,
    delinquent (observed), delinquency_probability.
    """
    data = delinquency_training_set(tables).withColumn("holdout", holdout_flag("customer_id"))
    model = logistic_pipeline(DELINQUENCY_FEATURES).fit(data.where(~F.col("holdout")))
    scored = model.transform(data)
    return scored.select(
        "customer_id",
        "holdout",
        F.col("label").cast("int").alias("delinquent"),
        vector_to_array("probability")[1].alias("delinquency_probability"),
    )


def holdout_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve of the held-out predictions."""
    held = predictions.where(F.col("holdout")).select(
        F.col("delinquent").cast("double").alias("label"),
        F.col("delinquency_probability").alias("score"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    return evaluator.evaluate(held)


RISK_FACTORS = ("credit", "income", "employment", "assets")
CALIBRATION_ROWS = (
    "application_id long, customer_id long, credit double, income double, employment double, assets double, label double, holdout boolean"
)


def calibration_set(tables: LoanTables, policy: Policy = WORST_HISTORY_POLICY) -> DataFrame:
    """Distinct application factor rows with a good-repayment label (no serious delinquency).

    The bureau score enters on the 0-100 scale of the other three factors,
    so that the fitted weights are comparable.
    """
    d = decisions(tables, policy)
    repayment = customer_repayment_profile(tables).select("customer_id", "delinquent_loans")
    joined = skew_join(
        repayment,
        d,
        "customer_id",
        hot=applicant_hot_customers(tables),
        salt_columns=["application_id", "received_at"],
    )
    rows = joined.select(
        "application_id",
        "customer_id",
        rules.scaled_credit_score("credit_score", 300.0, 850.0).alias("credit"),
        F.col("income_risk_score").cast("double").alias("income"),
        F.col("employment_risk_score").cast("double").alias("employment"),
        F.col("asset_risk_score").cast("double").alias("assets"),
        (F.col("delinquent_loans") == 0).cast("double").alias("label"),
    )
    return rows.dropna(subset=list(RISK_FACTORS)).distinct()


def risk_weight_calibration(spark: SparkSession, tables: LoanTables) -> DataFrame:
    """Weights of the four risk factors fitted to observed repayment.

    A logistic regression of good repayment on the four factor scores, with
    coefficients held non-negative (a higher factor may never mean riskier),
    on unstandardised 0-100 inputs. The coefficients, normalised to sum to 1,
    are the fitted weights. One row per factor with the current weight, the
    fitted weight, the raw coefficient and the held-out area under the curve.
    """
    path = work_dir(spark, "calibration-rows")
    calibration_set(tables).withColumn("holdout", holdout_flag("customer_id")).write.parquet(path)
    data = spark.read.schema(CALIBRATION_ROWS).parquet(path)  # fitting and judging read them several times
    assembler = VectorAssembler(inputCols=list(RISK_FACTORS), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=100,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(RISK_FACTORS), [0.0] * len(RISK_FACTORS)),
        upperBoundsOnCoefficients=Matrices.dense(1, len(RISK_FACTORS), [1e6] * len(RISK_FACTORS)),
        lowerBoundsOnIntercepts=Vectors.dense([-1e6]),
        upperBoundsOnIntercepts=Vectors.dense([1e6]),
    )
    model = Pipeline(stages=[assembler, lr]).fit(data.where(~F.col("holdout")))
    lr_model = model.stages[-1]
    coefficients = [float(x) for x in lr_model.coefficients]
    total = sum(coefficients)
    held = model.transform(data.where(F.col("holdout")))
    auc = (
        BinaryClassificationEvaluator(labelCol="label").evaluate(held)
        if held.limit(1).count()
        else None
    )
    current = (
        WORST_HISTORY_POLICY.credit_weight,
        WORST_HISTORY_POLICY.income_weight,
        WORST_HISTORY_POLICY.employment_weight,
        WORST_HISTORY_POLICY.assets_weight,
    )
    rows = [
        (factor, float(cur), (coef / total) if total > 0 else None, coef, auc)
        for factor, cur, coef in zip(RISK_FACTORS, current, coefficients)
    ]
    schema = "factor string, current_weight double, fitted_weight double, coefficient double, holdout_auc double"
    return spark.createDataFrame(rows, schema)
