"""Find each symbol's most correlated peers within its sector.

The search is exact, so compute cost is quadratic in sector size, but pairs are never materialized as rows.
Each sector is split into tiles of bounded size. A task computes one tile's correlations with a few matrix
multiplications and emits only the top candidates for each symbol.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.market.returns import MIN_RETURNS, return_series
from kronefolio.operators.shipping import register_pickle_by_value
from kronefolio.operators.tiles import TILE_KEY, assign_tiles
from kronefolio.sinks.scratch import materialize

register_pickle_by_value(__name__)

# Correlations are rounded to this many decimals for ranking. Ties are broken by peer symbol.
_RANK_DECIMALS = 9

# A one-pass variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6

_CANDIDATES_SCHEMA = "sector string, symbol string, peer_symbol string, common_days bigint, correlation double, rounded double"


def sector_peer_correlation(
    returns: DataFrame,
    assets: DataFrame,
    top_n: int = 3,
    min_days: int = MIN_RETURNS,
    block_size: int = 1000,
) -> DataFrame:
    """Rank each symbol's sector peers by the Pearson correlation of their returns on overlapping days."""
    sectors = assets.selectExpr("asset_id AS symbol", "sector").dropna().distinct()
    series = return_series(returns, min_days).where(
        "array_min(returns) < array_max(returns)"
    )
    sector_series = materialize(series.join(sectors, "symbol"), "sector-series")
    candidates = (
        assign_tiles(sector_series, ["sector"], "symbol", block_size)
        .groupBy("sector", *TILE_KEY)
        .applyInPandas(
            lambda key, tile: _top_peers_in_tile(key, tile, top_n, min_days),
            _CANDIDATES_SCHEMA,
        )
    )
    rank_window = Window.partitionBy("sector", "symbol").orderBy(
        F.desc("rounded"), "peer_symbol"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .selectExpr(
            "sector", "symbol", "place", "peer_symbol", "common_days", "correlation"
        )
    )


def _top_peers_in_tile(
    key: tuple, tile: pd.DataFrame, top_n: int, min_days: int
) -> pd.DataFrame:
    sector, low_block, high_block = key
    tile = tile.sort_values("symbol")
    symbols = tile["symbol"].to_numpy()
    matrix = _build_returns_matrix(tile)
    low_mask = (tile["block"] == low_block).to_numpy()
    high_mask = (tile["block"] == high_block).to_numpy()
    common_days, correlation = _correlate(matrix[low_mask], matrix[high_mask], min_days)
    if low_block == high_block:
        np.fill_diagonal(correlation, np.nan)
    top_peers = [
        _top_peers_per_symbol(
            symbols[low_mask], symbols[high_mask], common_days, correlation, top_n
        )
    ]
    if low_block != high_block:
        top_peers.append(
            _top_peers_per_symbol(
                symbols[high_mask],
                symbols[low_mask],
                common_days.T,
                correlation.T,
                top_n,
            )
        )
    return pd.concat(top_peers).assign(sector=sector)


def _build_returns_matrix(tile: pd.DataFrame) -> np.ndarray:
    """Pivot returns into a symbol-by-day matrix, with NaN for missing values."""
    calendar, col_indices = np.unique(
        np.concatenate(tile["days"].to_list()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    matrix = np.full((len(tile), len(calendar)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(tile["returns"].to_list())
    return matrix


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and correlation for every pair of left and right rows.

    The correlation is NaN if the overlap is shorter than ``min_days`` or either series is constant over it.
    """
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x, y = (
        np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    common_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    nearly_constant = (sq_dev_x <= _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for row, column in np.argwhere(nearly_constant & (common_days >= min_days)):
        correlation[row, column] = _correlate_pair(left[row], right[column])
    return common_days, np.where(
        common_days >= min_days, np.clip(correlation, -1, 1), np.nan
    )


def _correlate_pair(x: np.ndarray, y: np.ndarray) -> float:
    overlap_mask = np.isfinite(x) & np.isfinite(y)
    x, y = x[overlap_mask], y[overlap_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _top_peers_per_symbol(
    symbols: np.ndarray,
    peer_symbols: np.ndarray,
    common_days: np.ndarray,
    correlation: np.ndarray,
    top_n: int,
) -> pd.DataFrame:
    """Return the ``top_n`` most correlated peers for each symbol.

    ``peer_symbols`` must be in ascending order so that the stable sort breaks ties by symbol. NaN sorts last.
    """
    rounded = np.round(correlation, _RANK_DECIMALS)
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :top_n]
    row_indices = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
    col_indices = top_indices.ravel()
    return pd.DataFrame(
        {
            "symbol": symbols[row_indices],
            "peer_symbol": peer_symbols[col_indices],
            "common_days": common_days[row_indices, col_indices].astype(np.int64),
            "correlation": correlation[row_indices, col_indices],
            "rounded": rounded[row_indices, col_indices],
        }
    ).dropna()
