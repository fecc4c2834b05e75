"""Size thresholds that select a job's execution strategy. They never affect results.

Each can be set like any other Spark setting, for example ``--conf spark.specimill.hotGroupRows=N``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are treated as skewed and split across tasks.
HOT_GROUP_ROWS = ConfigLimit("spark.specimill.hotGroupRows", 200_000)

# Lookup tables larger than this use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = ConfigLimit("spark.specimill.broadcastBytes", 256 << 20)

# Target chunk size for reading and compressing an archive's text files.
PIECE_BYTES = ConfigLimit("spark.specimill.pieceBytes", 32 << 20)

# Target bytes of record text per task when grouping large inputs by id.
GROUPING_BYTES = ConfigLimit("spark.specimill.groupingBytes", 32 << 20)

# Target bucket size. A keyed table larger than this is bucketed when it is rewritten.
BUCKET_BYTES = ConfigLimit("spark.specimill.bucketBytes", 1 << 30)

# Above this count, small archive files are read by tasks instead of going through file listing.
LISTED_FILES = ConfigLimit("spark.specimill.listedFiles", 1000)
