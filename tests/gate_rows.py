"""Row factories for API requests and staged gate reads. The message bodies are synthetic."""

import json

from linentrace.functions.times import to_site_timezone
from tests.support import at


def make_api_request(request_id, route, time_str="09:00", **body):
    return (request_id, route, to_site_timezone(at(time_str)), json.dumps(body))


def make_gate_message(request_id, reader, *records, time_str="09:00"):
    return make_api_request(
        request_id,
        "gate_reads",
        time_str,
        commandCode=57,
        hardwareKey=reader,
        tagRecords=list(records),
    )


def read(row_no, read_id, time_str, reader="G1", epc="A", processed="FALSE"):
    values = {
        "read_id": read_id,
        "hardware_key": reader,
        "epc": epc,
        "processed": processed,
    }
    return {"row_no": row_no, "read_timestamp": time_str and at(time_str), **values}
