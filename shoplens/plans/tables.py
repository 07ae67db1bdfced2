"""A per-dataset catalog of the cleaned tables that every job starts from."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_dir
from shoplens.sources.clean import CLEANERS, clean_order_reviews
from shoplens.sources.raw import read_raw

_CATALOGS: dict[tuple[int, str, str], "Tables"] = {}
_CATALOGS_LOCK = threading.Lock()


class Tables:
    """Raw extracts under ``base`` and their cleaned tables, built lazily.

    A cleaned table (or a derived frame registered with :meth:`memo`) is
    built once per catalog.  With ``persist`` on, it is cached with Spark's
    memory-and-disk storage so the jobs of one run reuse it; a lost executor
    recomputes its blocks from the (deterministic) plan.  Frames registered
    with ``cut=True`` feed iterative model fits; they are checkpointed to the
    shared ``spark.checkpoint.dir`` instead, so a lost executor re-reads
    files rather than replaying the whole feature build.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet",
                 persist: bool | None = None):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        if persist is None:
            persist = spark.conf.get("shoplens.cache", "true").lower() == "true"
        self.persist = persist
        self._frames: dict[str, DataFrame] = {}
        self._objects: dict[str, object] = {}
        self._guard = threading.Lock()
        self._key_locks: dict[str, threading.Lock] = {}

    def _lock_for(self, key: str) -> threading.Lock:
        """One lock per entry, so concurrent jobs build a shared frame once."""
        with self._guard:
            return self._key_locks.setdefault(key, threading.Lock())

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.base, table, self.fmt)

    def clean(self, table: str) -> DataFrame:
        raw_name, cleaner = CLEANERS[table]
        return self.memo(f"clean:{table}", lambda: cleaner(self.raw(raw_name)))

    def once(self, key: str, build) -> DataFrame:
        """What :meth:`memo` holds under ``key``, or else a frame that isn't cached.

        For steps that read it once and keep their own result: Spark then
        moves only the columns that they need.
        """
        return self._frames[key] if key in self._frames else build()

    def clean_once(self, table: str) -> DataFrame:
        """A cleaned table for a step that reads it once."""
        raw_name, cleaner = CLEANERS[table]
        return self.once(f"clean:{table}", lambda: cleaner(self.raw(raw_name)))

    def review_scores(self) -> DataFrame:
        """The latest review of each order without its texts, for a step that reads it once."""
        return self.once("clean:order_reviews", lambda: clean_order_reviews(self.raw("order_reviews"), texts=False))

    def memo(self, key: str, build, cut: bool = False) -> DataFrame:
        if key in self._frames:
            return self._frames[key]
        with self._lock_for(f"frame:{key}"):
            if key not in self._frames:
                df = build()
                if self.persist and cut:
                    checkpoint_dir(self.spark)
                    df = df.checkpoint(eager=True)
                elif self.persist:
                    df = df.persist()
                self._frames[key] = df
        return self._frames[key]

    def keep(self, key: str, build):
        """Build a driver-side object (a fitted model, a small result) once."""
        if key in self._objects:
            return self._objects[key]
        with self._lock_for(f"object:{key}"):
            if key not in self._objects:
                self._objects[key] = build()
        return self._objects[key]

    def release(self) -> None:
        """Free what the cached frames hold; they are computed anew when used again."""
        for df in self._frames.values():
            if df.storageLevel.useMemory or df.storageLevel.useDisk:
                df.unpersist()

    # Shorthands for the cleaned tables.
    @property
    def orders(self) -> DataFrame:
        return self.clean("orders")

    @property
    def customers(self) -> DataFrame:
        return self.clean("customers")

    @property
    def items(self) -> DataFrame:
        return self.clean("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.clean("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.clean("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.clean("products")

    @property
    def sellers(self) -> DataFrame:
        return self.clean("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.clean("geolocation")


def catalog(spark: SparkSession, base: str, fmt: str = "parquet") -> Tables:
    """The shared catalog for ``base`` in this session."""
    key = (id(spark), base, fmt)
    with _CATALOGS_LOCK:
        if key not in _CATALOGS:
            _CATALOGS[key] = Tables(spark, base, fmt)
        return _CATALOGS[key]


def reset_catalogs() -> None:
    """Drop every shared catalog and release its cached frames."""
    with _CATALOGS_LOCK:
        for t in list(_CATALOGS.values()):
            t.release()
        _CATALOGS.clear()
