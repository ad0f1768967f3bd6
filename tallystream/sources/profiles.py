"""Deployment profiles: one row of job options per profile, defaults applied."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, functions as F

# Option defaults used when a profile leaves the option unset.
DEFAULT_BATCH_SECONDS = 60
DEFAULT_BATCH_JSON = True
DEFAULT_ROLLUP = "Hour"
DEFAULT_MAX_MESSAGES = 1000
DEFAULT_WINDOW_SECONDS = 60
DEFAULT_SLIDE_SECONDS = 10


@dataclass(frozen=True)
class JobProfile:
    profile: str
    job_name: str
    local_mode: bool = False
    batch_seconds: int = DEFAULT_BATCH_SECONDS
    num_executors: int = 1
    num_reader_threads: int = 1
    input_topics: str = ""
    output_topic: str | None = None
    checkpoint_enabled: bool = True
    checkpoint_in_store: bool = False
    checkpoint_folder: str | None = None
    collector_endpoint: str | None = None
    queue_name: str | None = None
    batch_json: bool = DEFAULT_BATCH_JSON
    send_to_kafka: bool = True
    save_to_store: bool = False
    rollup: str = DEFAULT_ROLLUP
    max_messages: int = DEFAULT_MAX_MESSAGES
    window_seconds: int = DEFAULT_WINDOW_SECONDS
    slide_seconds: int = DEFAULT_SLIDE_SECONDS

    @property
    def routes_to_collector(self) -> bool:
        """HTTP collector when either flag is on, the console otherwise."""
        return bool(self.send_to_kafka or self.save_to_store)

    def request_params(self) -> str:
        return request_params(self.batch_json, self.rollup, self.save_to_store, self.send_to_kafka)

    def collector_url(self) -> str:
        return (self.collector_endpoint or "") + (self.queue_name or "")


def request_params(batch_json: bool, rollup: str, persist: bool, stream: bool) -> str:
    """The collector's query string, booleans in lower case."""
    return (
        f"batch={str(bool(batch_json)).lower()}&rollup={rollup}"
        f"&persist={str(bool(persist)).lower()}&stream={str(bool(stream)).lower()}"
    )


def _default(value, default):
    return default if value is None else value


def load_profile(profiles: DataFrame, name: str) -> JobProfile:
    """Fetch one profile row (a small options table) and apply the defaults."""
    rows = profiles.filter(F.col("profile") == name).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"profile {name!r} not found (or not unique)")
    return _with_defaults(rows[0])


def load_profiles(profiles: DataFrame) -> list[JobProfile]:
    """Every profile, by name. The table has one row for each deployment."""
    return [_with_defaults(row) for row in profiles.orderBy("profile").collect()]


def _with_defaults(row: Row) -> JobProfile:
    r = row.asDict()
    return JobProfile(
        profile=r["profile"],
        job_name=r["job_name"],
        local_mode=bool(r.get("local_mode")),
        batch_seconds=int(_default(r.get("batch_seconds"), DEFAULT_BATCH_SECONDS)),
        num_executors=int(_default(r.get("num_executors"), 1)),
        num_reader_threads=int(_default(r.get("num_reader_threads"), 1)),
        input_topics=r.get("input_topics") or "",
        output_topic=r.get("output_topic"),
        checkpoint_enabled=bool(_default(r.get("checkpoint_enabled"), True)),
        checkpoint_in_store=bool(_default(r.get("checkpoint_in_store"), False)),
        checkpoint_folder=r.get("checkpoint_folder"),
        collector_endpoint=r.get("collector_endpoint"),
        queue_name=r.get("queue_name"),
        batch_json=bool(_default(r.get("batch_json"), DEFAULT_BATCH_JSON)),
        send_to_kafka=bool(_default(r.get("send_to_kafka"), True)),
        save_to_store=bool(_default(r.get("save_to_store"), False)),
        rollup=_default(r.get("rollup"), DEFAULT_ROLLUP),
        max_messages=int(_default(r.get("max_messages"), DEFAULT_MAX_MESSAGES)),
        window_seconds=int(_default(r.get("window_seconds"), DEFAULT_WINDOW_SECONDS)),
        slide_seconds=int(_default(r.get("slide_seconds"), DEFAULT_SLIDE_SECONDS)),
    )
