"""Lead tables kept by lead id, so that joining and reducing them needs no shuffle.

All rows of a lead lie in one bucket, of the leads and of both logs alike. A load adds its own rows and
touches nothing else. Leads come in ever more complete copies; which one counts
is a maximum over a total order, so reducing the kept copies (``dedupe_leads``) gives the
same lead however the rows were split into loads, and happens within a bucket.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.sources.store import Change, Store
from adfunnel.sources.tables import SCHEMAS

KEY, _PART = "lead_id", "_part"


class KeptTables:
    """The tables of ``store`` that are bucketed by lead id: ``kept.leads``, ``kept.assignments``, ``kept.status_log``.

    The buckets are Spark's own, and the folders are entered in the session's catalog when first used. Only loads
    whose change was committed are visible. The number of buckets is fixed by the first load;
    give each about 128 MB of rows to come.
    """

    def __init__(self, store: Store, buckets: int | None = None):
        self.store, self.spark = store, store.spark
        self._buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.read(name)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """All rows of the table ``name``, as of the newest commit or of ``version``."""
        state = self.store.state(version)
        parts = sorted(set(state["tables"].get(name, {}).values()))
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        entry = self._entry(name, state["notes"]["buckets"])
        self.spark.catalog.refreshTable(entry)
        return self.spark.table(entry).where(F.col(_PART).isin(parts)).select(*SCHEMAS[name].names)

    def add(self, change: Change, load, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to the table ``name`` as the load ``load``, visible when ``change`` is committed."""
        self._write(change, name, rows, {**change.tables.get(name, {}), str(load): uuid.uuid4().hex}, str(load))

    def compact(self, name: str, reduce) -> None:
        """Rewrite all loads of a table as one, with ``reduce`` (such as ``dedupe_leads``) applied to the rows."""
        with self.store.change() as change:
            part = uuid.uuid4().hex
            rows = reduce(self.read(name, change.base))
            self._write(change, name, rows, dict.fromkeys(change.tables.get(name, {}), part), None)

    def _write(self, change: Change, name: str, rows: DataFrame, parts: dict[str, str], load: str | None) -> None:
        buckets = change.notes.setdefault("buckets", self._buckets)
        part = parts[load] if load else next(iter(parts.values()))
        rows = rows.select(*SCHEMAS[name].names, F.lit(part).alias(_PART))
        rows.repartition(buckets, KEY).write.insertInto(self._entry(name, buckets))
        change.tables[name] = parts

    def _entry(self, name: str, buckets: int) -> str:
        """The catalog's name of the folder that holds the table's buckets."""
        path = f"{self.store.path}/{name}"
        entry = "kept_" + hashlib.sha1(path.encode()).hexdigest()[:20]
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in SCHEMAS[name])
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {entry} ({columns}, {_PART} string) USING parquet "
                       f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
        return entry
