"""Write rows to external systems through Spark connectors."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Connector:
    """A Spark data source identified by format name, such as a message topic, search index or key-value store.

    Set hosts and credentials in ``options`` or the session config. The connector's package must be on the classpath.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> Connector:
        """Load ``format`` and ``options`` from a JSON file, which keeps secrets off the command line."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
