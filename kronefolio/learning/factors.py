"""Common factors in daily returns, computed as the leading singular vectors of the return matrix.

The matrix has one row per symbol and stays distributed. Its date-by-date Gram matrix is aggregated in a single pass,
so the data held on any one node is bounded by the number of dates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.market.returns import MIN_RETURNS, return_series
from kronefolio.operators.columns import evaluate_once
from kronefolio.operators.shipping import register_pickle_by_value
from kronefolio.sinks.scratch import materialize

register_pickle_by_value(__name__)

# Factors with an explained variance ratio below this value are floating-point noise.
_EPSILON = 1e-13

_SYMBOLS_PER_BATCH = 512
_SCHEMA = "factor int, date date, score double, explained_share double"


def return_factor_model(
    returns: DataFrame, factors: int = 3, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return each factor's ``score`` per date and its explained variance ratio.

    Returns are centred per symbol and missing values are treated as zero. Each score vector has unit norm, with its
    sign chosen so that the largest-magnitude entry is positive.
    """
    series = materialize(
        _centre_returns(return_series(returns, min_returns)), "centred-returns"
    )
    by_day = series.selectExpr("entries", "posexplode(days) AS (nth, day)").groupBy(
        "day"
    )
    sum_sq_by_day = dict(by_day.agg(F.expr("sum(pow(entries[nth], 2))")).collect())
    calendar = np.array(sorted(sum_sq_by_day), dtype=np.int32)
    total_sum_sq = sum(sum_sq_by_day.values())
    if not total_sum_sq:
        return returns.sparkSession.createDataFrame([], _SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(series, calendar))
    top_eigenvalues = eigenvalues[::-1][:factors]
    top_eigenvectors = eigenvectors[:, ::-1][:, :factors]
    scores = [
        pa.table(
            {
                "factor": np.full(len(calendar), factor_id),
                "date": calendar.astype("datetime64[D]"),
                "score": eigenvector
                * np.sign(eigenvector[np.abs(eigenvector).argmax()]),
                "explained_share": np.full(len(calendar), eigenvalue / total_sum_sq),
            }
        )
        for factor_id, (eigenvalue, eigenvector) in enumerate(
            zip(top_eigenvalues, top_eigenvectors.T), start=1
        )
        if eigenvalue > _EPSILON * total_sum_sq
    ]
    return returns.sparkSession.createDataFrame(pa.concat_tables(scores), _SCHEMA)


def _centre_returns(series: DataFrame) -> DataFrame:
    """Mean-centre each series, shifting by its first return so that a constant series gives exact zeros."""
    offset = F.expr(
        "aggregate(returns, 0d, (total, value) -> total + (value - returns[0])) / size(returns)"
    )
    return evaluate_once(series, "offset", offset).selectExpr(
        "days", "transform(returns, value -> value - returns[0] - offset) AS entries"
    )


def _gram_matrix(series: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Compute a partial Gram matrix per partition, then sum the partial results by date."""

    def compute_partial_gram(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((len(calendar), len(calendar)))
        for batch in batches:
            for start in range(0, len(batch), _SYMBOLS_PER_BATCH):
                matrix = _to_dense_matrix(
                    batch.iloc[start : start + _SYMBOLS_PER_BATCH], calendar
                )
                gram += matrix.T @ matrix
        yield pd.DataFrame({"day": calendar, "values": list(gram)})

    partials = series.mapInPandas(compute_partial_gram, "day int, values array<double>")
    rows_by_day = dict(
        partials.groupBy("day")
        .agg(Summarizer.sum(array_to_vector(F.col("values"))))
        .collect()
    )
    return np.array([rows_by_day[day].toArray() for day in calendar])


def _to_dense_matrix(batch: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(batch), len(calendar)))
    rows = np.repeat(np.arange(len(batch)), batch["days"].map(len))
    columns = np.searchsorted(calendar, np.concatenate(batch["days"].to_list()))
    matrix[rows, columns] = np.concatenate(batch["entries"].to_list())
    return matrix
