"""Registry of streaming jobs and their inputs, used to start a job on a landing folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tillroll.streaming import bursts, clashes, corrections, lateness, totals


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's entry point and inputs.

    `start` takes a stream of `arrivals`, then the static `tables`, then the output folder.
    A job that needs only some of the stream's columns lists them in `columns`.
    """

    start: Callable[..., StreamingQuery]
    arrivals: str = "card_transactions"
    columns: tuple[str, ...] = ("*",)
    tables: tuple[str, ...] = ()


AMOUNT_BY_CLIENT = StreamJob(totals.amount_by_client, columns=("client_id", "amount"))
CITY_STATISTICS = StreamJob(
    totals.city_statistics, "transaction_lines", columns=("line_text",)
)
CHIP_USAGE = StreamJob(totals.chip_usage, columns=("txn_time", "use_chip"))
TOP_CATEGORIES_BY_STATE = StreamJob(
    totals.top_categories_by_state,
    columns=("merchant_state", "mcc"),
    tables=("mcc_dim", "us_states"),
)
WEEKLY_LOCATION_SPEND = StreamJob(
    totals.weekly_location_spend, columns=("txn_time", "amount", "merchant_state")
)
DAILY_CLOSE = StreamJob(lateness.daily_close)
INGEST_ONCE = StreamJob(lateness.ingest_once)
CARD_BURSTS = StreamJob(bursts.card_bursts, columns=bursts.INPUT_COLUMNS)
LOCATION_CLASHES = StreamJob(clashes.location_clashes, columns=clashes.USE_COLUMNS)
CORRECTED_CITY_TOTALS = StreamJob(
    corrections.corrected_city_totals,
    "transaction_corrections",
    tables=("card_transactions",),
)

STREAM_JOBS = {
    job.start.__name__: job
    for job in (
        AMOUNT_BY_CLIENT,
        CITY_STATISTICS,
        CHIP_USAGE,
        TOP_CATEGORIES_BY_STATE,
        WEEKLY_LOCATION_SPEND,
        DAILY_CLOSE,
        INGEST_ONCE,
        CARD_BURSTS,
        LOCATION_CLASHES,
        CORRECTED_CITY_TOTALS,
    )
}
