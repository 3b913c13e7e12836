"""Parse service requests: reader messages, and requests that reference a reader or a submission."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.functions.evaluation import optimizer_barrier
from linentrace.functions.ids import read_id
from linentrace.functions.json_text import (
    parse_json_object,
    required_objects,
    required_text,
)
from linentrace.functions.times import to_site_timestamp_ntz
from linentrace.operators.skips import first_failure_reason

# Request routes.
GATE_READS_ROUTE = "gate_reads"
GATE_SYNC_ROUTE = "gate_sync"
GATE_ENQUEUE_ROUTE = "gate_enqueue"
RELAY_CONFIRM_ROUTE = "relay_confirm"
HANDHELD_SYNC_ROUTE = "handheld_sync"

# Schema of a gate reader message. Numbers may be quoted or unquoted, and are parsed as strings either way.
_MESSAGE_HEADER_FIELDS = {
    "commandCode": "string",
    "hardwareKey": "string",
    "tagRecNums": "string",
}
_TAG_RECORDS_SCHEMA = "array<struct<Epc: string, antNo: string, Len: string>>"
_MESSAGE_FIELDS = _MESSAGE_HEADER_FIELDS | {"tagRecords": _TAG_RECORDS_SCHEMA}


def _parse_requests(
    requests: DataFrame, route: str, payload: Column, required_fields: Mapping[str, str]
) -> DataFrame:
    """Return the requests on ``route`` with their ``payload`` flattened and a ``reason`` for rejected ones.

    ``required_fields`` maps each required JSON key to the payload field it is parsed into.
    """
    parsed = requests.filter(F.col("route") == route).withColumn(
        "payload", optimizer_barrier(payload)
    )
    missing_field_rules = {
        f"missing {key}": F.col(f"payload.{field}").isNull()
        for key, field in required_fields.items()
    }
    reason = first_failure_reason(
        {"malformed": F.col("payload").isNull(), **missing_field_rules}
    )
    return parsed.select(*requests.columns, "payload.*", reason.alias("reason"))


def parse_reader_payloads(requests: DataFrame) -> DataFrame:
    """Parse and validate reader messages. Rejected messages have a non-null ``reason``.

    The declared record count and the fields of individual records are not validated.
    """

    def build_payload(message: Column, records: Column) -> Column:
        return F.struct(
            required_text("body", message, "commandCode").alias("command_code"),
            required_text("body", message, "hardwareKey").alias("hardware_key"),
            message["tagRecNums"].alias("tag_rec_nums"),
            required_objects(records).alias("records"),
        )

    full_payload = parse_json_object(
        "body",
        _MESSAGE_FIELDS,
        lambda message: build_payload(message, message["tagRecords"]),
    )
    # Records of the wrong type fail to parse just like malformed JSON. Parsing only the header distinguishes the two.
    header_payload = parse_json_object(
        "body",
        _MESSAGE_HEADER_FIELDS,
        lambda message: build_payload(message, F.lit(None).cast(_TAG_RECORDS_SCHEMA)),
    )
    required_fields = {
        "commandCode": "command_code",
        "hardwareKey": "hardware_key",
        "tagRecords": "records",
    }
    messages = _parse_requests(
        requests,
        GATE_READS_ROUTE,
        F.coalesce(full_payload, header_payload),
        required_fields,
    )
    return messages.withColumn("read_timestamp", to_site_timestamp_ntz("requested_at"))


def explode_tag_records(messages: DataFrame) -> DataFrame:
    """Explode accepted ``messages`` into one unprocessed read per tag record, each with a unique ``read_id``."""
    return messages.select(
        "*", F.posexplode("records").alias("record_pos", "record")
    ).select(
        "request_id",
        "record_pos",
        read_id("request_id", "record_pos").alias("read_id"),
        "read_timestamp",
        "hardware_key",
        "command_code",
        "tag_rec_nums",
        F.col("record.Epc").alias("epc"),
        F.col("record.antNo").alias("ant_no"),
        F.col("record.Len").alias("epc_len"),
        F.lit(False).alias("processed"),
    )


def build_message_responses(messages: DataFrame) -> DataFrame:
    """Build the response to each reader message, with its status and the number of reads inserted."""
    is_accepted = F.col("reason").isNull()
    return messages.select(
        "request_id",
        F.when(is_accepted, "ok").otherwise("error").alias("status"),
        F.when(is_accepted, F.col("hardware_key")).alias("hardware_key"),
        "read_timestamp",
        F.when(is_accepted, F.size("records"))
        .otherwise(0)
        .cast("bigint")
        .alias("inserted"),
    )


def _parse_single_key_requests(
    requests: DataFrame, route: str, key: str, output_col: str
) -> DataFrame:
    payload = parse_json_object(
        "body",
        {key: "string"},
        lambda parsed: F.struct(required_text("body", parsed, key).alias(output_col)),
    )
    return _parse_requests(requests, route, payload, {key: output_col})


def parse_reader_requests(requests: DataFrame, route: str) -> DataFrame:
    """Parse ``hardware_key`` from the requests on ``route``. Requests without one get a rejection ``reason``."""
    return _parse_single_key_requests(requests, route, "hardwareKey", "hardware_key")


def parse_submission_requests(requests: DataFrame) -> DataFrame:
    """Parse ``log_id`` from submission sync requests. Requests without one get a rejection ``reason``."""
    return _parse_single_key_requests(requests, HANDHELD_SYNC_ROUTE, "log_id", "log_id")
