"""Storage for reports as named tables (sections). Charts are stored as their underlying data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from feedgauge.runtime import run_concurrently
from feedgauge.sources.files import Folder, partition_name

Sections = dict[str, DataFrame]


@dataclass(frozen=True)
class ReportFolder:
    """One edition of a report, stored as ``<output>/<section>/edition=<edition>``.

    Rewriting an edition overwrites it, even with an empty DataFrame. Other editions are unaffected.
    """

    output: str
    edition: str

    def location(self, section: str) -> str:
        """Return the partition path for this edition of a section."""
        return f"{self.output}/{section}/{partition_name('edition', self.edition)}"

    def write(self, section: str, df: DataFrame) -> DataFrame:
        """Write a section as Parquet, preserving row order, and read it back."""
        folder = Folder(df.sparkSession, f"{self.output}/{section}")
        folder.publish(partition_name("edition", self.edition), df.write.parquet)
        return df.sparkSession.read.schema(df.schema).parquet(self.location(section))

    def write_all(self, sections: Mapping[str, DataFrame]) -> Sections:
        """Write multiple sections concurrently and return the stored DataFrames by name."""
        spark = next(iter(sections.values())).sparkSession
        write_tasks = (partial(self.write, name, df) for name, df in sections.items())
        return dict(zip(sections, run_concurrently(spark, *write_tasks)))
