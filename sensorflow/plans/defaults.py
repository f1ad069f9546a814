"""Constants of the sensor jobs, used as default arguments."""

# Route threshold in degrees: strictly above is high.
HIGH_THRESHOLD = 30.0
# Event-time and arrival-time windows: 15 s long, sliding by 5 s.
WINDOW_SECONDS = 15
SLIDE_SECONDS = 5
# Count windows: groups of 3 readings, sliding by 1.
COUNT_WINDOW = 3
# The rolling reduce adds 5 to the earlier timestamp at every step.
REDUCE_STEP = 5
# Out-of-order bound of the event-time watermark, in seconds.
WATERMARK_DELAY_SECONDS = 1
# Route labels and connect-map statuses ("warming" is spelled so).
HIGH, LOW = "high", "low"
WARMING, HEALTHY = "warming", "healthy"
# Names of the key-value hash, the search index / document type and the database table.
HASH_NAME = "sensor_temp"
INDEX_NAME, DOC_TYPE = "sensor", "readingData"
TABLE_NAME = "sensorReading"
