"""An append-only directory that other streams can read while batches are being written."""

import json
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from tickloom.sinks.tables import overwrite
from tickloom.storage import Location


@dataclass(frozen=True)
class FileLog:
    """A log of immutable Parquet files, each published exactly once even if its batch is replayed.

    A batch is fully staged and committed before its files are moved into place. Replaying a
    committed batch only moves the remaining staged files. Commits alternate between two marker
    files, so a crash while writing one leaves the other intact.
    """

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int, metadata=None) -> bool:
        """Append a batch and store a small JSON-serializable `metadata` value for the next batch.

        Returns whether `df` was evaluated, which is False if the batch was already committed.
        """
        if Location(self.spark, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"{self.path} has a file sink's log, which would hide new files"
            )
        staging_path, (older_commit, latest_commit) = (
            f"{self.path}/_staged",
            self._seals(),
        )
        if is_new := latest_commit["batch_id"] < batch_id:
            overwrite(df, staging_path)
            commit = older_commit | {"batch_id": batch_id, "note": metadata}
            Location(self.spark, f"{self.path}/{commit['name']}").write_text(
                json.dumps(commit)
            )
        for name in Location(self.spark, staging_path).children():
            if name.startswith("part-"):
                Location(self.spark, f"{staging_path}/{name}").move_to(
                    f"{self.path}/{name}"
                )
        return is_new

    def note_before(self, batch_id: int):
        """Return the metadata of the last batch committed before `batch_id`, or None if absent."""
        return [commit for commit in self._seals() if commit["batch_id"] < batch_id][
            -1
        ]["note"]

    def _seals(self) -> list[dict]:
        def read_commit(name: str) -> dict:
            text = Location(self.spark, f"{self.path}/{name}").read_text()
            return (
                json.loads(text)
                if text
                else {"name": name, "batch_id": -1, "note": None}
            )

        return sorted(
            map(read_commit, ("_seal_a", "_seal_b")), key=itemgetter("batch_id")
        )
