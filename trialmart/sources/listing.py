"""Live source for the registry's paged study listing (Spark Python data source).

Each filter in the ``filters`` option is an independent token chain and becomes one
input partition, so chains are fetched in parallel on executors while each chain is
followed page by page, as the listing requires. Rows have the landed-study layout
(chain, page_token, position, nct_id, study_json).

Options:

* ``filters``: JSON array of query-string fragments, one per chain
  (e.g. ``"filter.advanced=AREA[StartDate]RANGE[2001-01-01,2001-12-31]"``);
* ``url``: listing endpoint; ``pageSize`` (default 1000); ``timeout`` seconds (30);
* ``cap``: stop a chain once it has this many studies, checked before each page;
* ``retries``: attempts for responses 429/500/502/503/504 (default 5);
* ``pagesDir``: read recorded responses ``<pagesDir>/<chain index>/<token or _first>.json``
  instead of calling ``url`` (for replays and tests).

As a stream (``spark.readStream``) it reads the studies that were updated since the last run. Offsets are days, so a
stopped stream goes on with the day after its last one:

* ``since``: the first day of all (2000-01-01 if left out); ``until``: the last day, else the last complete one in UTC;
* ``changed``: query-string fragment for the days, with ``{first}`` and ``{last}``.

A response without a ``studies`` array or a failed request fails the task; task
retries fetch again, so land the rows (``sources.ndjson.land_documents``) before use.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Functions of this module run inside Python workers. Shipping them by value lets
# executors run them without the package installed, as long as PySpark is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "chain string, page_token string, position int, nct_id string, study_json string"
RETRY_STATUSES = {429, 500, 502, 503, 504}
CHANGED = "query.term=" + urllib.parse.quote("AREA[LastUpdatePostDate]RANGE[") + "{first},{last}" + urllib.parse.quote("]")


class ChainPartition(InputPartition):
    def __init__(self, index: int, chain: str):
        super().__init__(index)
        self.index = index
        self.chain = chain


class RegistryListingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "registry_listing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema) -> "RegistryListingReader":
        return RegistryListingReader(self.options)

    def streamReader(self, schema) -> "ChangedStudiesReader":
        return ChangedStudiesReader(self.options, self.reader(schema))


class RegistryListingReader(DataSourceReader):
    def __init__(self, options):
        self.filters = json.loads(options.get("filters", '[""]'))
        self.url = options.get("url", "")
        self.page_size = int(options.get("pageSize", "1000"))
        self.timeout = float(options.get("timeout", "30"))
        self.cap = int(options["cap"]) if options.get("cap") else None
        self.retries = int(options.get("retries", "5"))
        self.pages_dir = options.get("pagesDir")

    def partitions(self):
        return [ChainPartition(i, chain) for i, chain in enumerate(self.filters)]

    def _fetch(self, partition: ChainPartition, token: str | None) -> dict:
        if self.pages_dir:
            name = token if token else "_first"
            with open(os.path.join(self.pages_dir, str(partition.index), f"{name}.json"), encoding="utf-8") as f:
                return json.load(f)
        params = {"format": "json", "pageSize": str(self.page_size)}
        if token:
            params["pageToken"] = token
        query = urllib.parse.urlencode(params)
        if partition.chain:
            query = f"{query}&{partition.chain}"
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as response:
                    return json.loads(response.read().decode("utf-8"))
            except (OSError, http.client.HTTPException) as error:  # timeouts and lost connections too
                refused = isinstance(error, urllib.error.HTTPError) and error.code not in RETRY_STATUSES
                if refused or attempt == self.retries - 1:
                    raise
                time.sleep(min(60.0, 2.0 ** attempt))
        raise RuntimeError("unreachable")

    def read(self, partition: ChainPartition) -> Iterator[tuple]:
        token = None
        taken = 0
        while self.cap is None or taken < self.cap:
            page = self._fetch(partition, token)
            studies = page["studies"]
            for position, study in enumerate(studies):
                nct = (((study or {}).get("protocolSection") or {}).get("identificationModule") or {}).get("nctId")
                yield (partition.chain, token, position, nct, json.dumps(study, separators=(",", ":")))
            taken += len(studies)
            token = page.get("nextPageToken")
            if not token:
                break


class ChangedStudiesReader(DataSourceStreamReader):
    """Studies by the day of their last update; ``listing`` fetches the pages of each day range."""

    def __init__(self, options, listing: RegistryListingReader):
        self.since = dt.date.fromisoformat(options.get("since", "2000-01-01"))
        self.until = options.get("until")
        self.changed = options.get("changed", CHANGED)
        self.listing = listing

    def initialOffset(self) -> dict:
        return {"read_until": (self.since - dt.timedelta(1)).isoformat()}

    def latestOffset(self) -> dict:
        # Studies may still be posted today, so today is left for the next run.
        return {"read_until": self.until or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(1)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[ChainPartition]:
        first = dt.date.fromisoformat(start["read_until"]) + dt.timedelta(1)
        if first > dt.date.fromisoformat(end["read_until"]):
            return []
        days = self.changed.format(first=first.isoformat(), last=end["read_until"])
        return [ChainPartition(p.index, f"{p.chain}&{days}" if p.chain else days) for p in self.listing.partitions()]

    def read(self, partition: ChainPartition) -> Iterator[tuple]:
        return self.listing.read(partition)

    def commit(self, end: dict) -> None:
        """Nothing to release: the stream's checkpoint keeps the offset."""


def register(spark) -> None:
    """Make ``registry_listing`` available to ``spark.read`` and ``spark.readStream`` in this session."""
    spark.dataSource.register(RegistryListingSource)
