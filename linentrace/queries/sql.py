"""DuckDB SQL fragments shared by the reference statements that accompany the Spark queries.

They are written independently of the Spark code and its constants so the two can be cross-checked.
"""

RUN_LOCAL_TIMESTAMP = "TIMESTAMP '2025-07-01 00:00:00'"
RUN_TIMESTAMPTZ = "TIMESTAMPTZ '2025-06-30 15:00:00+00'"
REQUEST_LOCAL_TIMESTAMP = "make_timestamp(epoch_us(requested_at)) + INTERVAL 9 HOUR"

LOG_TYPE = "CASE WHEN flow IN ('handheld', 'gate') THEN 'receiving' ELSE flow END"
STATUS = "CASE WHEN flow IN ('handheld', 'gate') THEN 'receiving' ELSE upper(flow[1]) || flow[2:] END"
IS_VALID = "coalesce(log_id <> '' AND rfid_id <> '' AND listing_id <> '' AND warehouse_name <> '', false)"
LATEST_FIRST = "received_at DESC NULLS LAST, seq DESC"

LOG_WITH_TYPE = f"(SELECT *, {LOG_TYPE} AS log_type FROM tag_log)"
FIRST_TOURS = "(FROM cleaning_tours QUALIFY row_number() OVER (PARTITION BY cleaning_id ORDER BY seq) = 1)"
FINISHED_PICKS = "(FROM pick_staging WHERE selected_sku = 'END' AND NOT is_formatted AND NOT is_processing)"
VALID_READS = "(FROM gate_staging WHERE read_timestamp IS NOT NULL AND hardware_key <> '' AND epc <> '')"
GATE_LOG_IDS = "(SELECT log_id FROM tag_log WHERE flow = 'gate' AND log_id IS NOT NULL)"

WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def tokens(expr: str) -> str:
    """Build an expression that splits the comma-separated ``expr`` into trimmed, non-empty tags."""
    return f"[{strip('part')} FOR part IN string_split(coalesce({expr}, ''), ',') IF {strip('part')} <> '']"


def parse_integer(expr: str) -> str:
    """Build an expression that parses the manually entered quantity ``expr`` as an integer, or null if invalid."""
    digits = f"translate({strip(expr)}, '０１２３４５６７８９', '0123456789')"
    return f"""CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+(_[0-9]+)*')
        THEN try_cast(replace({digits}, '_', '') AS BIGINT) END"""


def format_timestamp(expr: str, separator: str = " ") -> str:
    """Build an expression that formats the timestamp ``expr`` with microsecond precision."""
    return f"strftime({expr}, '%Y-%m-%d{separator}%H:%M:%S.%f')"


UNPROCESSED_READ = f"coalesce(lower({strip('processed')}) = 'false', false)"

_LOG_COLUMNS = "seq, flow, log_id, rfid_id, warehouse_name, listing_id, source, hardware_key, received_at"

HANDHELD_TAG_ROWS = f"""(
    SELECT seq, 'handheld' AS flow, coalesce(log_id, '') = '' AS id_generated,
        coalesce(nullif(log_id, ''), printf('log_handheld%016x', seq)) AS log_id,
        CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS tag_pos, unnest(tags) AS rfid_id,
        warehouse_name, listing_id, 'AppSheet' AS source, NULL::VARCHAR AS hardware_key,
        {RUN_LOCAL_TIMESTAMP} AS received_at, submitted_at, false AS processed
    FROM (SELECT *, {tokens("rfid_list")} AS tags FROM handheld_staging WHERE NOT processed))"""

PICK_TAG_ROWS = f"""(
    SELECT p.seq, 'picking' AS flow, cleaning_id, coalesce(log_id, '') = '' AS id_generated,
        coalesce(nullif(log_id, ''), printf('log_picking%016x', p.seq)) AS log_id,
        CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS tag_pos, unnest(tags) AS rfid_id,
        room_name_common_area_name AS warehouse_name, listing_id, 'AppSheet' AS source,
        NULL::VARCHAR AS hardware_key, {RUN_LOCAL_TIMESTAMP} AS received_at, false AS processed
    FROM (SELECT *, {tokens("scanned_rfid_list_str")} AS tags FROM {FINISHED_PICKS}) p
    JOIN {FIRST_TOURS} USING (cleaning_id))"""

SYNCED_LOG = f"""(
    SELECT {_LOG_COLUMNS}, processed, false AS is_token FROM tag_log
    UNION ALL SELECT {_LOG_COLUMNS}, processed, true FROM {HANDHELD_TAG_ROWS}
    UNION ALL SELECT {_LOG_COLUMNS}, processed, true FROM {PICK_TAG_ROWS})"""


def pending_rows_sql(log: str = "tag_log") -> str:
    """Build a subquery for the unprocessed rows of ``log`` whose submission is not in the ledger."""
    return f"""(
        FROM (SELECT *, {LOG_TYPE} AS log_type FROM {log}) l
        WHERE NOT processed AND NOT EXISTS (
            FROM processed_ledger p WHERE p.log_id = l.log_id AND p.log_type = l.log_type))"""


def applied_rows_sql(*flows: str, log: str = "tag_log") -> str:
    """Build a subquery for the valid pending rows of ``flows``."""
    return f"(FROM {pending_rows_sql(log)} WHERE {IS_VALID} AND flow IN {list(flows)})"


def cycle_pending_rows_sql(log: str = "tag_log") -> str:
    """Build a subquery for the pending rows seen in one cycle, where the gate update runs after the handheld update."""
    return f"""(
        WITH waiting AS {pending_rows_sql(log)}
        FROM waiting w WHERE flow IN ('handheld', 'picking') OR flow = 'gate' AND NOT EXISTS (
            FROM (FROM waiting WHERE flow = 'handheld' AND {IS_VALID}) h WHERE h.log_id = w.log_id))"""


def merged_items_sql(updates: str, order_by: str = LATEST_FIRST) -> str:
    """Build a query for the item table after merging ``updates``, using the first row per tag by ``order_by``."""
    return f"""
        WITH winners AS (
            SELECT *, bool_or(flow IN ('handheld', 'gate')) OVER (PARTITION BY rfid_id) AS was_received
            FROM {updates} QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {order_by}) = 1)
        SELECT rfid_id, {STATUS} AS status, if(was_received OR epc IS NULL, rfid_id, epc) AS epc,
            CASE flow WHEN 'handheld' THEN 'AppSheet' WHEN 'gate' THEN w.hardware_key ELSE source END
                AS hardware_key,
            {format_timestamp("received_at")} AS read_timestamp, w.listing_id, warehouse_name AS wh_name, sku_id
        FROM tag_items JOIN winners w USING (rfid_id)
        UNION ALL FROM tag_items ANTI JOIN winners USING (rfid_id)"""


def parsed_requests_sql(route: str, *keys: str) -> str:
    """Build a subquery for requests on ``route``, with the JSON body as ``doc`` and each key's valid value or null."""
    key_columns = ", ".join(
        f"""CASE WHEN json_type(doc, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            AND (doc -> '$.{key}')::VARCHAR NOT IN ('""', '0') THEN doc ->> '$.{key}' END AS {key}"""
        for key in keys
    )
    return f"""(
        SELECT *, {key_columns} FROM (
            SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc
            FROM api_requests WHERE route = '{route}'))"""


MESSAGES = f"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN commandCode IS NULL THEN 'missing commandCode'
        WHEN hardwareKey IS NULL THEN 'missing hardwareKey'
        WHEN list_distinct([json_type(r) FOR r IN records]) <> ['OBJECT'] THEN 'missing tagRecords'
        END AS reason
    FROM (SELECT *, json_extract(doc, '$.tagRecords[*]') AS records, {REQUEST_LOCAL_TIMESTAMP} AS read_timestamp
          FROM {parsed_requests_sql("gate_reads", "commandCode", "hardwareKey")}))"""

MESSAGE_READS = f"""(
    SELECT request_id, record_pos, printf('R-%016X-%08X', request_id, record_pos) AS read_id,
        read_timestamp, hardwareKey AS hardware_key, commandCode AS command_code,
        doc ->> '$.tagRecNums' AS tag_rec_nums, record ->> '$.Epc' AS epc, record ->> '$.antNo' AS ant_no,
        record ->> '$.Len' AS epc_len, false AS processed
    FROM (SELECT *, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos,
              unnest(records) AS record
          FROM {MESSAGES} WHERE reason IS NULL))"""

DELAYED_SYNCS = f"""(
    SELECT request_id, hardwareKey AS hardware_key, {REQUEST_LOCAL_TIMESTAMP} + INTERVAL 15 MINUTE AS due_at
    FROM {parsed_requests_sql("gate_enqueue", "hardwareKey")} WHERE hardwareKey IS NOT NULL)"""


def sessionized_reads_sql(keys: str, gap: str) -> str:
    """Build a subquery for valid reads with a ``session`` number that increments after inactivity exceeding ``gap``."""
    window = f"OVER (PARTITION BY {keys} ORDER BY read_timestamp, row_no)"
    return f"""(
        SELECT *, sum(opens::INTEGER) {window} AS session FROM (
            SELECT *, coalesce(read_timestamp > lag(read_timestamp) {window} + INTERVAL {gap}, true) AS opens
            FROM {VALID_READS}))"""


DATED_ENTRIES = """(
    SELECT *, CASE WHEN entry_date NOT LIKE '0000%' AND regexp_full_match(
            entry_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
        THEN try_strptime(entry_date, ['%Y/%m/%d %H:%M:%S', '%Y/%m/%d']) END AS entry_at
    FROM stock_entries)"""

SIGN = """CASE WHEN category IN ('1_通常入庫', '2_追加発注入庫') THEN 1
    WHEN category IN ('3_通常出庫', '4_横持ち出庫', '5_不具合品') THEN -1 END"""
DONE_MARK = "chr(10004) || chr(65039)"
NOT_DONE = f"{strip('done')} IS DISTINCT FROM {DONE_MARK}"

STOCK_CELLS = f"""(
    SELECT *, {parse_integer("cell")} AS qty, {SIGN} AS sign,
        CASE sku_name WHEN 'bathmat' THEN '537545' WHEN 'bathtowel' THEN '847415'
            WHEN 'doubleduvetcover' THEN '486613' WHEN 'doublesheets' THEN '747762'
            WHEN 'handtowel' THEN '358431' WHEN 'singleduvetcover' THEN '276665'
            WHEN 'pillowcase' THEN '170662' WHEN 'singlesheets' THEN '738653' END AS sku_id
    FROM {DATED_ENTRIES} UNPIVOT (cell FOR sku_name IN (bathmat, bathtowel, doubleduvetcover, doublesheets,
        handtowel, singleduvetcover, pillowcase, singlesheets, bathrobe)))"""

OPEN_MOVEMENTS = f"""(
    SELECT *, sign * qty::HUGEINT AS delta FROM {STOCK_CELLS}
    WHERE qty <> 0 AND sign IS NOT NULL AND {NOT_DONE})"""

STOCK_NETS = f"""(
    SELECT warehouse_id, sku_id, sum(delta) AS net_delta, count(*) AS n_movements
    FROM {OPEN_MOVEMENTS} WHERE sku_id IS NOT NULL GROUP BY ALL)"""

FIRST_BALANCES = f"""(
    SELECT *, if(coalesce(quantity, '') = '', 0, {parse_integer("quantity")}) AS balance FROM stock_balances
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY row_no) = 1)"""
