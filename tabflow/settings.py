"""Tuning settings read from the Spark session. They affect work distribution, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum number of narrow rows per group sorted by a single task. Larger groups are split.
MAX_GROUP_ROWS = Setting("spark.tabflow.maxGroupRows", 500_000)

# Target rows per task for high-cardinality aggregations (nearly one group per row).
TASK_ROWS = Setting("spark.tabflow.taskRows", 500_000)

# Rows per block when splitting a large sheet. One sheet row can explode into hundreds of facts.
SHEET_BLOCK_ROWS = Setting("spark.tabflow.sheetBlockRows", 50_000)

# Maximum number of edges for a graph, such as a chart slice, to be traversed within a single row.
MAX_PACKED_EDGES = Setting("spark.tabflow.maxPackedEdges", 1_000)

# Maximum size of a CSV file read by a single task. Larger files are read in splits of this size.
MAX_FILE_BYTES = Setting("spark.tabflow.maxFileBytes", 8 << 20)

# Maximum uncompressed size of workbook data decoded together, and of shared strings held in task
# memory. Above this, each tab gets its own task and shared strings are resolved with a join.
MAX_MEMBER_BYTES = Setting("spark.tabflow.maxMemberBytes", 16 << 20)

# Broadcast threshold for lookup tables, measured by the size of their rows cast to strings.
MAX_BROADCAST_BYTES = Setting("spark.tabflow.maxBroadcastBytes", 16 << 20)

# Number of salt buckets per join key when a lookup table is too large to broadcast.
LOOKUP_SALTS = Setting("spark.tabflow.lookupSalts", 32)

# Built-in Spark setting, used as the user's preferred level of parallelism for this data.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Built-in Spark setting. Above this many shuffle partitions, tasks buffer all their rows in memory.
BYPASS_MERGE_THRESHOLD = Setting("spark.shuffle.sort.bypassMergeThreshold", 200)

# Number of state store partitions for a streaming query. Cannot be changed after its first run.
STATE_PARTITIONS = Setting("spark.tabflow.statePartitions", 200)
