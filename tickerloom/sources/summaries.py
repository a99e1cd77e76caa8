"""Small summary tables that are updated incrementally from new source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import folders
from tickerloom.sources.tables import Published, create_empty_df


class IncrementalSummary:
    """A versioned summary table that tracks which source files it has processed."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.schema = spark, schema
        self._versions = Published(spark, path, folders.RotatingFolders(spark))

    def refreshed(
        self, update_fn: Callable[..., DataFrame], *source_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``update_fn`` to the summary and each source's new rows, and return the result.

        The update is skipped if there are no new files. A source may rewrite its files, so
        ``update_fn`` must be idempotent for rows it has already processed.
        """
        current_dir = self._versions.current()
        processed_files = set(
            folders.read_lines(self.spark, f"{current_dir}/_SOURCES")
            if current_dir
            else ()
        )
        source_files = [set(df.inputFiles()) for df in source_dfs]
        if any(files - processed_files for files in source_files):
            new_dfs = (
                self._rows(df, files - processed_files)
                for df, files in zip(source_dfs, source_files)
            )
            previous_df = self._versions.read(self.schema)
            with self._versions.next_version() as version_dir:
                update_fn(previous_df, *new_dfs).select(
                    *previous_df.columns
                ).write.parquet(version_dir)
                folders.write_lines(
                    self.spark,
                    f"{version_dir}/_SOURCES",
                    sorted(set().union(*source_files)),
                )
        return self._versions.read(self.schema)

    def _rows(self, source_df: DataFrame, files: set[str]) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, source_df.schema)
        return self.spark.read.schema(source_df.schema).parquet(
            *map(folders.literal_path, files)
        )
