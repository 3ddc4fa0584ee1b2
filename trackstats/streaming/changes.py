"""A table that a stream keeps changing, stored as a base and the batches of changes since.

Nothing that readers need is ever rewritten in place. Each micro-batch adds a folder of its own, in
proportion to the batch; a replayed batch replaces only that folder. Once the changes outgrow half
the base, both are merged into the base of the next generation, which counts from the moment it is
complete. A stop between any two writes therefore loses nothing: either the old generation still
holds everything, or the new one does.

A table belongs to one stream checkpoint, as batches are known by their number. A stream that
starts over with a new checkpoint needs a new folder.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackstats.sources.files import delete_folder, folder_bytes, matching_paths, path_exists


class ChangedTable:
    """The table under ``root``; ``merge(base, changes)`` gives its rows.

    ``changes`` has the rows of all batches since the base and a column ``batch``, their number.
    ``base`` is None as long as nothing was merged or stored at the start.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        self.spark, self.root, self.merge = spark, root, merge
        self.written: list[int] = []

    def _base(self, generation: int) -> str:
        return posixpath.join(self.root, f"base-{generation:06d}")

    def _changes(self, generation: int) -> str:
        return posixpath.join(self.root, f"changes-{generation:06d}")

    def generation(self) -> int:
        """The newest complete generation, 0 before the first merge."""
        complete = matching_paths(self.spark, posixpath.join(self.root, "base-*", "_SUCCESS"))
        return max((int(posixpath.dirname(path)[-6:]) for path in complete), default=0)

    def start(self, rows: DataFrame) -> None:
        """Store the first rows, unless the table exists."""
        if not matching_paths(self.spark, posixpath.join(self.root, "base-*", "_SUCCESS")):
            rows.write.mode("overwrite").parquet(self._base(0))

    def read(self) -> DataFrame:
        """The table's rows as of now."""
        generation = self.generation()
        base, changes = self._base(generation), self._changes(generation)
        rows = self.spark.read.parquet(base) if path_exists(self.spark, posixpath.join(base, "_SUCCESS")) else None
        if rows is not None and not path_exists(self.spark, changes):
            return rows
        return self.merge(rows, self.spark.read.parquet(changes))

    def add(self, batch: DataFrame, number: int) -> None:
        """Add a batch of changes; the same batch again changes nothing."""
        batch.write.mode("overwrite").parquet(posixpath.join(self._changes(self.generation()), f"batch={number}"))

    def compact(self) -> None:
        """Merge the changes into a new base if they have outgrown half the old one.

        Of the generations that this object wrote, the last two stay, so running reads can finish.
        """
        old = self.generation()
        if 2 * folder_bytes(self.spark, self._changes(old)) <= folder_bytes(self.spark, self._base(old)):
            return
        self.read().write.mode("overwrite").parquet(self._base(old + 1))
        self.written.append(old + 1)
        for generation in self.written[:-2]:
            delete_folder(self.spark, self._base(generation))
            delete_folder(self.spark, self._changes(generation))
        self.written = self.written[-2:]
