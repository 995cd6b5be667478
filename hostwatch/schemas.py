"""Message schemas and the column mappings that flatten them.

Every JSON leaf is declared as a string: payloads mix quoted and bare
numbers, and the archives keep the text exactly as received. Typed columns
are derived afterwards with guarded casts.
"""

from pyspark.sql import types as T

S = T.StringType()

# dstat groups of a metrics sample, with their leaves in flattened order and
# the prefix each flattened column takes.
METRIC_GROUPS = [
    ("total_cpu_usage", "cpu_usage", ["usr", "sys", "idl", "wai", "hiq", "siq"]),
    ("memory_usage", "mem_usage", ["used", "buff", "free", "cach"]),
    ("dsk/total", "dsk_total", ["writ", "read"]),
    ("paging", "paging_usage", ["in", "out"]),
    ("net/total", "net_total", ["recv", "send"]),
    ("system", "system_usage", ["int", "csw"]),
]

METRIC_LEAF_COLUMNS = [f"{prefix}_{leaf}" for _, prefix, leaves in METRIC_GROUPS for leaf in leaves]
METRIC_FLAT_COLUMNS = ["hostname", "time"] + METRIC_LEAF_COLUMNS
METRIC_TYPED_COLUMNS = [
    "cpu_usage_usr", "cpu_usage_sys", "cpu_usage_wai", "cpu_usage_hiq", "cpu_usage_siq",
    "dsk_total_writ", "dsk_total_read", "mem_usage_used",
]
CPU_BUSY_PARTS = ["cpu_usage_usr", "cpu_usage_sys", "cpu_usage_wai", "cpu_usage_hiq", "cpu_usage_siq"]
WINDOW_AVG_INPUTS = ["cpu_usage_total", "dsk_total_writ", "dsk_total_read", "mem_usage_used"]


def _struct(names):
    return T.StructType([T.StructField(n, S) for n in names])


def metrics_schema(leaves=None):
    """Nested metrics payload schema; ``leaves`` limits it to some flattened columns."""
    groups = []
    for group, prefix, names in METRIC_GROUPS:
        keep = [n for n in names if leaves is None or f"{prefix}_{n}" in leaves]
        if keep:
            groups.append(T.StructField(group, _struct(keep)))
    return T.StructType([
        T.StructField("hostname", S),
        T.StructField("@timestamp", S),
        T.StructField("dstat", T.StructType(groups)),
    ])


ACCESS_FIELDS = ["host", "user", "method", "path", "code", "size", "referer", "agent", "timestamp"]
ACCESS_SCHEMA = _struct(ACCESS_FIELDS)

ALERT_FIELDS = [
    "hostname", "window_start", "window_end", "avg_cpu_usage_total",
    "avg_dsk_total_writ", "avg_dsk_total_read", "avg_mem_usage_used", "key",
]
ALERT_SCHEMA = _struct(ALERT_FIELDS)
ALERT_VALUE_FIELDS = ALERT_FIELDS[:-1]

# Columns of the keyed metrics table, key first.
METRICS_TABLE_COLUMNS = ["key"] + METRIC_FLAT_COLUMNS

# Metrics archive rows: month first, ts last; partitioned by hostname then month.
METRICS_ARCHIVE_COLUMNS = ["month"] + METRIC_FLAT_COLUMNS + ["ts"]
METRICS_ARCHIVE_SCHEMA = _struct(METRICS_ARCHIVE_COLUMNS)
ALERT_ARCHIVE_COLUMNS = ["month"] + ALERT_VALUE_FIELDS + ["ts"]
ALERT_ARCHIVE_SCHEMA = _struct(ALERT_ARCHIVE_COLUMNS)
ARCHIVE_PARTITIONS = ["hostname", "month"]

# Message tables mirror what a topic source yields.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
ARRIVAL_ORDER = ["broker_ts", "msg_partition", "msg_offset"]

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", S),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", S),
])

COLLECTOR_SCHEMA = T.StructType([
    T.StructField("tag", S),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("record", S),
])
