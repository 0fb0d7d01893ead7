"""Polling endpoints until they are ready, as a stream of their responses.

A source that follows a clock tells the query up to which moment requests are due.
Every run then sends the requests that have fallen due since: the first when it
starts, the next every 30 seconds, the last after 3000 seconds, and none after a
200.  What a run has sent is kept in the query's state, so polling goes on where
it stopped after a restart; requests of a batch that failed are sent again.

Runs are dealt over a fixed number of groups, and Spark calls Python once per group,
not once per run.  A batch takes up only runs that had requests left after the last
one; those whose time is up are forgotten.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ingestkit.functions.text import plus_seconds
from ingestkit.operators.runs import OK_STATUS, READY_TIMEOUT_S, RUN_KEY
from ingestkit.sources.http import urllib_fetch

# Shipped to Python workers by value: executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLL_INTERVAL_S = 30
# Groups over which runs are dealt; fixed, as the state in a checkpoint depends on it.
RUN_GROUPS = 256
# Responses that a task holds before it passes them on.
_HELD_RESPONSES = 5_000
RESPONSES_SCHEMA = (
    "endpoint_id BIGINT, run_date DATE, request INT, requested_at TIMESTAMP_NTZ, status_code INT, body STRING"
)

#: Gives the present moment, UTC without a zone.
Clock = Callable[[], dt.datetime]
#: Takes a target (its columns) and the moment of the request, and returns status
#: and body; it raises OSError or ValueError when no response arrives.
Ask = Callable[[dict, dt.datetime], tuple]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ask_url(target: dict, moment: dt.datetime) -> tuple:
    """GET the target's ``url``."""
    return urllib_fetch(str(target["url"]).strip(), 10.0)[:2]


class _ClockReader(DataSourceStreamReader):
    """Offsets are moments; a batch says after which one and up to which one
    requests are due."""

    def __init__(self, clock: Clock, parts: int):
        self.clock, self.parts = clock, parts

    def initialOffset(self) -> dict:
        return {"until": dt.datetime.min.isoformat()}

    def latestOffset(self) -> dict:
        return {"until": self.clock().isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["until"], end["until"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        since, until = map(dt.datetime.fromisoformat, partition.value)
        for part in range(self.parts):
            yield part, since, until


def clock_source(clock: Clock, parts: int) -> type[DataSource]:
    """A data source with one row per part of the targets and batch."""

    class PollClock(DataSource):
        @classmethod
        def name(cls) -> str:
            return "poll_clock"

        def schema(self) -> str:
            return "part INT, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _ClockReader(clock, parts)

    return PollClock


def due_requests(started: dt.datetime, sent: int, until: dt.datetime, every_s: int, timeout_s: int) -> Iterator[tuple[int, dt.datetime]]:
    """Number and moment of a run's requests after the first ``sent`` ones that
    are due by ``until``."""
    for request in range(sent + 1, timeout_s // every_s + 2):
        moment = started + dt.timedelta(seconds=every_s * (request - 1))
        if moment > until:
            return
        yield request, moment


def poll_until_ready(
    targets: DataFrame,
    ask: Ask = ask_url,
    clock: Clock = utc_now,
    every_s: int = POLL_INTERVAL_S,
    timeout_s: int = READY_TIMEOUT_S,
    ok_status: int = OK_STATUS,
) -> DataFrame:
    """Stream every response of every run until its first 200.

    ``targets`` has one row per run: endpoint_id, run_date, started_at and what
    ``ask`` needs, such as ``url``.  A request without a response has NULL status
    and body.
    """
    spark = targets.sparkSession
    spark.dataSource.register(clock_source(clock, RUN_GROUPS))
    ticks = spark.readStream.format("poll_clock").load()
    dealt = targets.withColumn("part", F.pmod(F.xxhash64(*RUN_KEY), F.lit(RUN_GROUPS)).cast("int"))

    def as_frame(responses: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(responses, columns=[*RUN_KEY, "request", "requested_at", "status_code", "body"])
        return frame.astype({"requested_at": "datetime64[us]", "status_code": "Int32"})

    def send(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # By endpoint and day: the requests sent, and whether the last one got a 200.
        kept, runs = {}, {(e, day): (sent, ready) for e, day, sent, ready in json.loads(state.get[0])} if state.exists else {}
        responses = []
        for frame in frames:
            for target in frame.to_dict("records"):
                endpoint, day = target["endpoint_id"], target["run_date"]
                sent, ready = runs.get((endpoint, day.toordinal()), (0, False))
                started, until = (pd.Timestamp(target[c]).to_pydatetime() for c in ("started_at", "until"))
                for sent, moment in () if ready else due_requests(started, sent, until, every_s, timeout_s):
                    try:
                        status, body = ask(target, moment)
                    except (OSError, ValueError):
                        status, body = None, None
                    responses.append((endpoint, day, sent, moment, status, body))
                    ready = status == ok_status
                    if ready:
                        break
                if started + dt.timedelta(seconds=timeout_s) > until:
                    kept[endpoint, day.toordinal()] = sent, ready
                if len(responses) >= _HELD_RESPONSES:
                    yield as_frame(responses)
                    responses = []
        state.update((json.dumps([(*run, *polled) for run, polled in kept.items()]),))
        yield as_frame(responses)

    unfinished = (F.col("started_at") <= F.col("until")) & (plus_seconds("started_at", timeout_s) > F.col("since"))
    return (
        dealt.join(F.broadcast(ticks), "part")
        .where(unfinished)
        .drop("since")
        .groupBy("part")
        .applyInPandasWithState(send, RESPONSES_SCHEMA, "runs STRING", "append", GroupStateTimeout.NoTimeout)
    )
