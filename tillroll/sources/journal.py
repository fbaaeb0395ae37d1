"""A commit log that tracks a job's completed work as a directory of sequentially numbered JSON records."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tillroll.paths import SharedPath

# A long-running job retains only this many of the records it wrote, to keep directory listings fast.
OWN_RECORDS_KEPT = 100


class Journal:
    """A commit log whose highest-numbered record is the current state. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = SharedPath(spark, folder)
        self._own: list[SharedPath] = []

    def latest(self) -> dict[str, Any]:
        """Return the latest record, including its `number`, or an empty dict if the journal is empty."""
        path = self._folder.last_match("*.json")
        return json.loads(path.read_text()) if path else {}

    def append(self, **record: Any) -> None:
        """Append a record by writing and renaming a temporary file, so a crash leaves the previous record current."""
        seq_num = self.latest().get("number", 0) + 1
        temp_path = self._folder / f"{uuid.uuid4().hex}.draft"
        final_path = self._folder / f"{seq_num:012}.json"
        temp_path.write_text(json.dumps({**record, "number": seq_num}))
        temp_path.move_to(final_path)
        self._own.append(final_path)
        if len(self._own) > OWN_RECORDS_KEPT:
            self._own.pop(0).discard()
