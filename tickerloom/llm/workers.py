"""Memory tuning for Python workers. These settings do not affect results."""

import ctypes
import platform

from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Two glibc ``mallopt`` parameter IDs, and the maximum mmap threshold that older glibc
# versions accept.
_TRIM_THRESHOLD = -1
_MMAP_THRESHOLD = -3
_OLD_MMAP_LIMIT = 32 << 20
_MAX_RETAINED_BYTES = 512 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Only wide rows such as texts reach Spark's default of 64 MB. The executor and the worker then
    both hold several copies of a batch outside Spark-managed memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def reuse_freed_memory() -> None:
    """Configure this worker's allocator to retain up to 512 MB of freed memory for reuse.

    By default, every large array is allocated directly from the kernel. On virtual machines, the
    resulting page faults can take several times as long as the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        if mallopt(_MMAP_THRESHOLD, _MAX_RETAINED_BYTES) or mallopt(
            _MMAP_THRESHOLD, _OLD_MMAP_LIMIT
        ):
            mallopt(_TRIM_THRESHOLD, _MAX_RETAINED_BYTES)
