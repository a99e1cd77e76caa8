"""Linear and additive forecast models.

``fit`` returns one row per ticker with enough bars: ``ticker``, ``bars``, ``last_ts``,
``fit_rmse``, ``failure`` and the ``model`` struct. ``predict`` returns a column expression over that
struct and an epoch seconds column, so predictions run entirely in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.forecasting.trend_fit import Seasonality, TrendSpec, fit_trends
from tickerloom.functions.times import SECONDS_PER_DAY, epoch_seconds
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.operators.skew import HotKeys
from tickerloom.schemas import CLOSE_COLUMNS

# Tight priors regularise seasonality on non-trading days, where no observations constrain it.
SEASONS = (
    Seasonality("weekly", period_days=7, order=3, size=0.01),
    Seasonality("yearly", period_days=365.25, order=10, size=0.1, min_days=730),
)


@dataclass(frozen=True)
class LinearModel:
    """Ordinary least squares regression of close price on time."""

    min_bars: int = 30

    def fit(self, bars: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Fit each ticker with one aggregation. No skew handling is needed, so ``hot`` is unused."""
        close = F.col("close_price")
        seconds = F.col("seconds")
        linear_aggs = self.line(close, seconds)
        stats_df = (
            bars.withColumn("seconds", epoch_seconds("ts"))
            .groupBy("ticker")
            .agg(
                F.expr("count(*) AS bars"),
                F.expr("max(ts) AS last_ts"),
                F.expr("var_pop(close_price) AS variance"),
                F.expr("covar_pop(close_price, seconds) AS covariance"),
                *(expr.alias(name) for name, expr in linear_aggs.items()),
            )
        )
        return stats_df.filter(F.col("bars") >= self.min_bars).select(
            "ticker",
            "bars",
            "last_ts",
            F.expr("sqrt(greatest(variance - slope * covariance, 0)) AS fit_rmse"),
            F.expr(
                "IF(nanvl(slope, NULL) IS NULL, 'The line has no finite slope', NULL) failure"
            ),
            self.from_line().alias("model"),
        )

    @staticmethod
    def line(close: Column, seconds: Column) -> dict[str, Column]:
        """Build the aggregate expressions for a linear regression over non-null closes."""
        return {
            "lowest": F.min(close),
            "highest": F.max(close),
            "mean_seconds": F.avg(F.when(close.isNotNull(), seconds)),
            "mean_close": F.avg(close),
            "slope": F.regr_slope(close, seconds),
        }

    @staticmethod
    def from_line() -> Column:
        """Build the model struct from the ``line`` aggregates, fitting constant series exactly."""
        return F.expr(
            "struct(mean_seconds, IF(lowest = highest, highest, mean_close) AS mean_close,"
            " IF(lowest = highest, 0, slope) AS slope)"
        )

    def predict(self, model_col: str, seconds_col: str) -> Column:
        """Evaluate the fitted line at the given time."""
        return F.expr(
            f"{model_col}.mean_close + {model_col}.slope * ({seconds_col} - {model_col}.mean_seconds)"
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A piecewise-linear trend with weekly and yearly seasonality.

    ``bend_scale`` is the scale of the Laplace prior on slope changes at the changepoints. Larger
    values make the trend more flexible.
    """

    min_bars: int = 30
    bend_scale: float = 0.05

    def fit(self, bars: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Fit each ticker independently."""
        return apply_per_series(
            bars.select(*CLOSE_COLUMNS), ["ts"], self.fit_series, hot=hot
        )

    def fit_series(self, closes: DataFrame, series: Series) -> DataFrame:
        """Fit within an existing per-series computation, reusing its shuffle."""
        spec = TrendSpec(1 / self.bend_scale, per_variance=True, seasons=SEASONS)
        rmse_sql = "scale * sqrt(squared_error / bars)"
        changepoints_sql = (
            "filter(zip_with(knots, slope_changes, (knot, change) ->"
            " named_struct('seconds', knot.seconds, 'change', change)), bend -> bend.change != 0)"
        )
        return fit_trends(closes, series, spec, self.min_bars).selectExpr(
            "ticker",
            "bars",
            "last_ts",
            f"{rmse_sql} AS fit_rmse",
            "failure",
            f"struct(origin, span, scale, base_level, base_slope, {changepoints_sql} AS bends, seasonal,"
            f" size(knots) AS knots, {rmse_sql} AS noise) AS model",
        )

    def components(self, model_col: str, seconds_col: str) -> dict[str, Column]:
        """Return the ``trend``, ``weekly`` and ``yearly`` components in price units."""
        trend_change_sql = (
            f"aggregate({model_col}.bends, {model_col}.base_slope * ({seconds_col} - {model_col}.origin),"
            f" (total, bend) -> total + bend.change * greatest({seconds_col} - bend.seconds, 0))"
        )
        component_sql = {
            "trend": f"{model_col}.base_level + {trend_change_sql} / {model_col}.span"
        }
        offset = 0
        for seasonality in SEASONS:
            fourier_features = [
                f"{trig_func}({frequency!r}D * {seconds_col})"
                for trig_func in ("sin", "cos")
                for frequency in seasonality.frequencies
            ]
            terms = (
                f"{model_col}.seasonal[{offset + i}] * {feature}"
                for i, feature in enumerate(fourier_features)
            )
            is_fitted = f"{model_col}.span >= {seasonality.min_days * SECONDS_PER_DAY}"
            component_sql[seasonality.name] = f"IF({is_fitted}, {' + '.join(terms)}, 0)"
            offset += len(fourier_features)
        return {
            name: F.expr(f"{model_col}.scale * ({sql})")
            for name, sql in component_sql.items()
        }

    def predict(self, model_col: str, seconds_col: str) -> Column:
        """Return the sum of the trend and seasonal components."""
        trend, *seasonal_components = self.components(model_col, seconds_col).values()
        return sum(seasonal_components, trend)

    def ahead(self, model_col: str, seconds_col: str) -> Column:
        """Return the time since the latest bar as a fraction of the history span, floored at 0."""
        return F.expr(
            f"greatest(({seconds_col} - {model_col}.origin) / {model_col}.span - 1, 0)"
        )

    def deviation(self, model_col: str, seconds_col: str) -> Column:
        """Return the predictive standard deviation of a future close.

        Future changepoints are assumed to occur at the historical rate, with Laplace-distributed
        slope changes of the historical mean magnitude. The closed-form variance of this process
        is added to the residual variance.
        """
        total_abs_change = f"aggregate({model_col}.bends, 0D, (total, bend) -> total + abs(bend.change))"
        trend_stddev = F.expr(
            f"{model_col}.scale * {total_abs_change} * sqrt(2 / (3 * greatest({model_col}.knots, 1)))"
        )
        return F.hypot(
            f"{model_col}.noise",
            trend_stddev * self.ahead(model_col, seconds_col) ** 1.5,
        )


Model = LinearModel | AdditiveModel

LINEAR = LinearModel()
ADDITIVE = AdditiveModel()
MODELS = {"linear": LINEAR, "additive": ADDITIVE}
