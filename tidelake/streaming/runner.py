"""Helpers around ``StreamingQuery`` lifecycles.

``drain_once`` is the run-to-completion mode: an ``availableNow`` query processes what its
sources hold, in as many micro-batches as their rate limits need, commits, and stops; the next
drain with the same checkpoint takes only what arrived since. ``await_caught_up`` serves
continuous queries (a processing-time trigger): it returns once every source's committed end
offset has reached the latest offset the source reported, without waiting out a trigger interval.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def drain_once(
    stream: DataFrame,
    fmt: str,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Process what the stream's sources hold into a file sink, then stop; returns the finished query."""
    writer = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    return query


def _caught_up(query: StreamingQuery, started_ms: float, exact: bool) -> bool:
    progress = query.lastProgress
    if not progress or query.status.get("isTriggerActive"):
        return False
    sources = progress.get("sources") or []
    reported = [s for s in sources if s.get("latestOffset") not in (None, "None")]
    if sources and len(reported) == len(sources):
        return all(s.get("endOffset") == s.get("latestOffset") for s in sources)
    if _progress_ms(progress) < started_ms:
        return False
    # Sources that report no latest offset (file sources): without a per-trigger rate limit one
    # trigger takes everything they hold. With one, only a trigger that found nothing new proves
    # the query has caught up.
    return not exact or progress.get("numInputRows", 0) == 0


def _progress_ms(progress: dict) -> float:
    from datetime import datetime

    stamp = progress.get("timestamp", "").replace("Z", "+00:00")
    return datetime.fromisoformat(stamp).timestamp() * 1000 if stamp else 0.0


def await_caught_up(
    queries: Iterable[StreamingQuery],
    timeout_seconds: float = 3600.0,
    poll_seconds: float = 0.5,
    since_ms: float | None = None,
    exact: bool = False,
) -> None:
    """Block until every query has committed the input its sources held; raise on failure.

    A query counts as caught up when its sources' committed end offsets equal their latest
    offsets, or, for sources that do not report a latest offset, once a trigger has completed
    that began at or after ``since_ms`` (epoch milliseconds; default: when the wait began; pass
    the time taken just before starting the queries). For rate-limited file sources
    (``maxFilesPerTrigger``) pass ``exact=True``: the wait then ends at a trigger that found no
    new input, which costs one more trigger interval.
    """
    pending = list(queries)
    started_ms = time.time() * 1000 if since_ms is None else since_ms
    deadline = time.monotonic() + timeout_seconds
    while pending:
        for query in list(pending):
            error = query.exception()
            if error is not None:
                raise error
            if not query.isActive or _caught_up(query, started_ms, exact):
                pending.remove(query)
        if pending:
            if time.monotonic() > deadline:
                raise TimeoutError(f"{len(pending)} streaming queries did not catch up in time")
            time.sleep(poll_seconds)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every self-ending query, then raise the first failure if any.

    Queries that run side by side commit independently; one failing must not leave the others
    running unobserved, so all are awaited before an error propagates.
    """
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as error:
            errors.append(error)
    if errors:
        raise errors[0]


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop queries; their checkpoints stay, so a restart resumes where they left off."""
    for query in queries:
        query.stop()


#: Name under which a query observes the rows it hands to its sink.
WRITTEN_ROWS = "written"


def commit_history(query: StreamingQuery) -> list[tuple[int, int, str]]:
    """The micro-batches a query committed in this run: (batch id, rows written, trigger time).

    The query must observe its rows as ``WRITTEN_ROWS``: input rows may carry no event. Batch ids
    continue across restarts from the same checkpoint, so they number a sink's commits.
    """
    out = []
    for progress in query.recentProgress:
        written = progress.observedMetrics.get(WRITTEN_ROWS)
        if progress.numInputRows > 0 and written is not None:
            out.append((int(progress.batchId), int(written["rows"]), progress.timestamp))
    return out
