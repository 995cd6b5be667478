"""Constants shared by the jobs: text formats, windows, thresholds, topics.

These are the settings of the telemetry deployment the jobs serve; every
job takes them as keyword defaults so callers can override any of them.
"""

# Event time as the collector stamps it into metric and access payloads.
PAYLOAD_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
# Window bounds and archive timestamps as rendered into alerts and archives.
WINDOW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Archive partition month.
MONTH_FORMAT = "yyyyMM"
# Time inside a combined-format web-server log line, e.g. 01/Feb/2024:08:59:59 +0900.
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Disk-write alerts: sliding windows of 2 minutes every minute, 3 minutes lateness.
METRIC_WINDOW = "2 minutes"
METRIC_SLIDE = "1 minute"
METRIC_LATENESS = "3 minutes"
DISK_WRITE_THRESHOLD = 1_000_000
CPU_THRESHOLD = 50

# 404 bursts: tumbling 1-minute windows, 2 minutes lateness, more than 2 hits.
ACCESS_WINDOW = "1 minute"
ACCESS_LATENESS = "2 minutes"
BURST_STATUS = 404
BURST_THRESHOLD = 2

# Topics the collector and the jobs exchange messages on.
METRICS_TOPIC = "tp-server-metrics"
ACCESS_TOPIC = "tp-apache-access"
SENSOR_TOPIC = "sensor-data"
ALERT_TOPIC = "filtered-metrics"

# Tag each access record carries once parsed and stamped by the collector.
ACCESS_TAG = "apache.access.full"
