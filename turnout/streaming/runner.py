"""Start streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint_location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with ``trigger_interval``, such as "5 minutes". If unset, process the available input and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
