"""Domain constants for the linen business: flows, statuses, SKUs and stock categories."""

from datetime import timedelta, timezone

# All sites use Japan Standard Time, which has no daylight saving.
SITE_ZONE = timezone(timedelta(hours=9))

# A flow identifies the channel through which a tag scan reached the log.
HANDHELD = "handheld"
GATE = "gate"
PICKING = "picking"
SHIPPING = "shipping"
CLEANING = "cleaning"

# All flows in update order, and the subset that the scheduled cycle runs.
FLOWS = (HANDHELD, GATE, PICKING, SHIPPING, CLEANING)
CYCLE_FLOWS = (HANDHELD, GATE, PICKING)

# Both receiving flows share one log type in the ledger and the skip log; other flows use their own name.
RECEIVING = "receiving"
RECEIVING_FLOWS = (HANDHELD, GATE)

# The item status set by each flow. Capitalization matches the item table.
ITEM_STATUS = {
    HANDHELD: "receiving",
    GATE: "receiving",
    PICKING: "Picking",
    SHIPPING: "Shipping",
    CLEANING: "Cleaning",
}

# The source recorded for scans that come from a form rather than a gate reader.
FORM_SOURCE = "AppSheet"

# Sentinel ``selected_sku`` value that marks the end of a pick list.
END_OF_PICK = "END"

# SKU ids, keyed by column name on the stock form.
SKU_IDS = {
    "bathmat": "537545",
    "bathtowel": "847415",
    "doubleduvetcover": "486613",
    "doublesheets": "747762",
    "handtowel": "358431",
    "singleduvetcover": "276665",
    "pillowcase": "170662",
    "singlesheets": "738653",
}

# Stock form categories. A transfer only debits the source stockroom: no destination is credited.
REGULAR_RECEIPT = "1_通常入庫"
EXTRA_RECEIPT = "2_追加発注入庫"
REGULAR_ISSUE = "3_通常出庫"
TRANSFER_OUT = "4_横持ち出庫"
DEFECTIVE = "5_不具合品"
INBOUND = (REGULAR_RECEIPT, EXTRA_RECEIPT)
OUTBOUND = (REGULAR_ISSUE, TRANSFER_OUT, DEFECTIVE)

# Marks a stock entry as applied. A check mark without the variation selector does not match.
DONE_MARK = "\N{HEAVY CHECK MARK}\N{VARIATION SELECTOR-16}"
