"""The warehouse behind the report queries.

Report queries read the published wide table and the star schema, exactly as
dashboards read a warehouse.  The first query of a session that needs the
warehouse for a data folder runs the backfill into a fresh folder under the
session's shared checkpoint folder; later queries of the same session read the
stored tables as long as the files of the raw tables are the same.  Nothing is
reused across sessions.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import SparkSession

from carlot.jobs.load import build_warehouse
from carlot.session import file_system, scratch_path
from carlot.sources.tables import read_gazetteer, read_listing_cards, table_path
from carlot.storage import Warehouse

# Report date of the queries: the last scrape day of the observed period.
REPORT_DATE = dt.date(2024, 6, 30)

_LOCK = threading.Lock()
_BUILT: dict[tuple, Warehouse] = {}


def input_version(spark: SparkSession, data_dir: str) -> frozenset:
    """Name, length and modification time of every file the warehouse is built from."""
    found = set()
    for table in ("listing_cards", "suburb_gazetteer"):
        fs, path = file_system(spark, table_path(data_dir, table))
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.add((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return frozenset(found)


def built_warehouse(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> Warehouse:
    """The warehouse backfilled from ``data_dir``, built once per session and state of its files."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), str(as_of), input_version(spark, data_dir))
    with _LOCK:
        if key not in _BUILT:
            wh = Warehouse(spark, scratch_path(spark, "warehouse"))
            build_warehouse(wh, read_listing_cards(spark, data_dir), read_gazetteer(spark, data_dir), as_of)
            _BUILT[key] = wh
        return _BUILT[key]


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a new folder, for jobs that must start from scratch."""
    return Warehouse(spark, scratch_path(spark, purpose))
