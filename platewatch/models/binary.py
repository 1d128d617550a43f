"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platewatch.functions.aggregates import sum_or_zero
from platewatch.storage.workspace import new_workspace_path


def predict_probability(
    train_df: DataFrame, df: DataFrame, output_col: str, **params: float | bool
) -> DataFrame:
    """Fit on `train_df` and add the predicted probability of label 1 to `df` as `output_col`.

    Both need a `features` vector, and `train_df` also needs a 0/1 `label` and a `weight`. If either class
    is missing, every row gets the smoothed positive rate. `params` are passed to MLlib's `LogisticRegression`.
    """
    positive_weight, total_weight = train_df.agg(
        sum_or_zero(col("label") * col("weight")), sum_or_zero("weight")
    ).first()
    if positive_weight in (0, total_weight):
        return df.withColumn(
            output_col, lit((positive_weight + 1) / (total_weight + 2))
        )
    model = LogisticRegression(weightCol="weight", **params).fit(train_df)
    # A freshly fitted model references the session, which Spark 4.1 cannot serialize to executors once any
    # of its queries has used `observe`. Saving and reloading the model drops that reference.
    path = new_workspace_path(df.sparkSession, "model")
    model.save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
