"""Names and schemas of the flow data model.

A flow record is one bidirectional connection of a network capture, written by
the capture sensors as 18 comma-separated text fields.  Every field is kept as
text so the archive stores exactly what was captured; operators cast only what
they compute on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 18 flow fields, in the order the capture files write them.
FLOW_FIELDS = [
    "StartTime", "Dur", "Proto", "SrcAddr", "Sport", "Dir", "DstAddr", "Dport", "State",
    "sTos", "dTos", "TotPkts", "TotBytes", "SrcBytes", "SrcPkts", "Label", "srcUdata", "dstUdata",
]

# The header line that opens every capture file (and sometimes reappears mid-file).
HEADER_LINE = ",".join(FLOW_FIELDS)

# Field positions used by the positional (line-level) jobs.
F_START_TIME = 0
F_SRC_ADDR = 3
F_DST_ADDR = 6
F_DST_PORT = 7

PAYLOAD_FIELDS = ["srcUdata", "dstUdata"]

FLOW_SCHEMA = StructType([StructField(name, StringType(), True) for name in FLOW_FIELDS])

ARCHIVE_COLUMNS = FLOW_FIELDS + ["flow_date"]
ARCHIVE_SCHEMA = StructType(FLOW_SCHEMA.fields + [StructField("flow_date", DateType(), True)])

STAGED_SCHEMA = StructType(FLOW_SCHEMA.fields + [StructField("source_file", StringType(), True)])

CALENDAR_ARCHIVE_SCHEMA = StructType(
    FLOW_SCHEMA.fields
    + [
        StructField("start_time", TimestampNTZType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
    ]
)

# Legacy archive layout: the 18 fields under a text day key such as 2026-2-9.
LEGACY_DAY_KEY = "_yyyymd"
LEGACY_ARCHIVE_SCHEMA = StructType(FLOW_SCHEMA.fields + [StructField(LEGACY_DAY_KEY, StringType(), True)])

CAPTURE_LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

HISTOGRAM_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("day", IntegerType(), True),
        StructField("hour", IntegerType(), True),
        StructField("n_flows", LongType(), True),
    ]
)

LEGACY_HISTOGRAM_SCHEMA = StructType(HISTOGRAM_SCHEMA.fields[1:])

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("is_valid", BooleanType(), False),
        StructField("reason", StringType(), True),
        StructField("from_day", DateType(), True),
        StructField("to_day", DateType(), True),
        StructField("ips", ArrayType(StringType()), False),
        StructField("ports", ArrayType(StringType()), False),
    ]
)
