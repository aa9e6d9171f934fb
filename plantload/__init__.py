"""Production-load planning on Spark.

From an order book, a history of production runs and recent output, the
package estimates each article's throughput through a tiered fallback match,
converts backlog and weekly forecasts from tonnes into shifts, nets off what
is already produced and reports load per line and week, stock coverage and a
monthly forecast.  Every operator is a ``DataFrame -> DataFrame`` function;
``plantload.plans`` chains them into the weekly and daily runs.
"""

from plantload.config import PlanConfig

__all__ = ["PlanConfig"]
