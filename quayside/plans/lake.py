"""Folder layout of a lake and the tables it keeps.

```
<root>/restricted/token_map/feed=<f>/batch_id=<n>/   (zip_token, zip) pairs
<root>/restricted/staged/feed=<f>/staging=<n>/        rows as tokenized, from which all else is written
<root>/batches/                                       files ingested, with the commit of each
<root>/seen_files/                                    files of landing folders, with a fingerprint
<root>/raw/<feed>/<folder>=<value>/                   raw batches as headed, compressed CSV, no ZIP
<root>/current_submissions/commit_number=<n>/         history of the keyed table
<root>/current_compacted/through=<n>/                 snapshot as of commit n, the base for later reads
<root>/reports/submissions_all                        lineage-free snapshot
<root>/reports/submissions_by_state_city_zip          location report
<root>/reports/claim_calls                            calls per claim beside its submission
<root>/quarantine/<feed>/                             inputs set aside
<root>/calls/...                                      channels and text-analysis results
```
Only the ``restricted`` root ever holds a clear ZIP.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def restricted(self) -> str:
        return f"{self.root}/restricted"

    @property
    def token_map(self) -> str:
        return f"{self.restricted}/token_map"

    def staged(self, feed: str) -> str:
        return f"{self.restricted}/staged/feed={feed}"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def seen_files(self) -> str:
        return f"{self.root}/seen_files"

    def raw(self, feed: str) -> str:
        return f"{self.root}/raw/{feed}"

    @property
    def history(self) -> str:
        return f"{self.root}/current_submissions"

    @property
    def compacted(self) -> str:
        return f"{self.root}/current_compacted"

    @property
    def submissions_all(self) -> str:
        return f"{self.root}/reports/submissions_all"

    @property
    def by_location(self) -> str:
        return f"{self.root}/reports/submissions_by_state_city_zip"

    @property
    def claim_calls(self) -> str:
        return f"{self.root}/reports/claim_calls"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    def calls(self, name: str) -> str:
        return f"{self.root}/calls/{name}"


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
