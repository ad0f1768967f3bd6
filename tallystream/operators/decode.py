"""Signal decoding operators: good rows, bad rows with reasons, key extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F
from pyspark.sql.types import StructType

from tallystream.functions.payload import (
    HOTEL_POSITION,
    SIGNAL_FIELDS,
    SIGNAL_SCHEMA,
    classify_payloads,
    fail_on_bad,
)

RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")
ON_ERROR = ("fail", "drop")


def classify_signals(
    records: DataFrame,
    *,
    schema: StructType = SIGNAL_SCHEMA,
    field_names: tuple[str, ...] = SIGNAL_FIELDS,
    key_position: int = HOTEL_POSITION,
    value: str = "msg_value",
) -> DataFrame:
    """Every record with its decode ``reason`` (null when good) and its fields."""
    return classify_payloads(
        records, value=value, schema=schema, field_names=field_names, key_position=key_position
    )


def decode_signals(
    records: DataFrame,
    *,
    on_error: str = "fail",
    observation: Observation | None = None,
    schema: StructType = SIGNAL_SCHEMA,
    field_names: tuple[str, ...] = SIGNAL_FIELDS,
    key_position: int = HOTEL_POSITION,
    keep: tuple[str, ...] = RECORD_COLUMNS,
    value: str = "msg_value",
) -> DataFrame:
    """Good signals only: the kept record columns plus one column per field.

    ``on_error="fail"`` (the default) stops the job at the first payload that
    yields no key; ``"drop"`` leaves such rows out.  Pass an ``Observation``
    to learn how many rows were read and how many were bad, without a second
    pass over the data.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    keep = tuple(c for c in keep if c in records.columns)
    df = classify_signals(
        records.select(*keep, value), schema=schema, field_names=field_names, key_position=key_position, value=value
    )
    if observation is not None:
        df = df.observe(
            observation,
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("reason").isNotNull()).alias("n_bad"),
        )
    if on_error == "fail":
        df = fail_on_bad(df, where=[c for c in ("topic", "kafka_partition", "kafka_offset") if c in keep])
    else:
        df = df.filter(F.col("reason").isNull())
    return df.select(*keep, *field_names)


def quarantine_bad_signals(
    records: DataFrame,
    *,
    schema: StructType = SIGNAL_SCHEMA,
    key_position: int = HOTEL_POSITION,
) -> DataFrame:
    """Every record that yields no key, with the first reason it fails.

    Together with :func:`decode_signals` each input row is accounted for once.
    """
    cols = [c for c in (*RECORD_COLUMNS, "msg_value") if c in records.columns]
    df = classify_signals(records.select(*cols), schema=schema, key_position=key_position)
    return df.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def extract_key(records: DataFrame, position: int = HOTEL_POSITION, *, key: str = "key") -> DataFrame:
    """The JSON string at ``position`` of the data array, as sent, for each
    record that has one; other records give no row."""
    if position < 0:
        raise ValueError("position must be zero or more")
    names = tuple(f"_f{i}" for i in range(position + 1))
    df = decode_signals(
        records, on_error="drop", field_names=names, key_position=position,
        keep=("topic", "kafka_partition", "kafka_offset"),
    )
    return df.select("topic", "kafka_partition", "kafka_offset", F.col(names[position]).alias(key))


def bad_reason_counts(classified: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Rows per reason within ``by`` groups, for the bad rows of a classified frame."""
    return (
        classified.filter(F.col("reason").isNotNull())
        .groupBy(*by, "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def write_decoded_and_quarantined(
    records: DataFrame,
    good_path: str,
    quarantine_path: str,
    *,
    mode: str = "append",
    keep: tuple[str, ...] = RECORD_COLUMNS,
) -> None:
    """Decode once and write good signals and quarantined records to their own
    tables.  The classification is checkpointed, so both writes read it
    instead of parsing the payloads twice; a bad payload never stops the job."""
    from tallystream.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(records.sparkSession)
    cols = [c for c in (*keep, "msg_value") if c in records.columns]
    classified = classify_signals(records.select(*cols)).checkpoint(eager=True)
    classified.filter(F.col("reason").isNull()).select(
        *[c for c in keep if c in records.columns], *SIGNAL_FIELDS
    ).write.mode(mode).parquet(good_path)
    classified.filter(F.col("reason").isNotNull()).select(*cols, "reason").write.mode(mode).parquet(quarantine_path)
