"""A warehouse: a folder of Parquet tables layered over an optional read-only base.

Layer tables only grow: new rows are appended as extra files. Queue and
repaired tables are replaced by writing a whole new version folder, never by
overwriting files that are being read; readers always take the newest
version plus the appends made after it. A rerun after a crash finds the
previous run's complete versions and appends, so writing parents before
children keeps the warehouse consistent.

Layers are partitioned by a hash of the raw key (alliance, country name, link),
so a load reads only the parts that its own keys fall into. A few stored rows
hang on a raw row or bronze row with another key than their own; they lie in a
part of their own, which every load reads.

Ids are reserved before any row carries them. The highest reserved id is kept
as the name of an empty file, so an id is never given out again, also after its
row is gone or a run has crashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators import keys
from strata.sources import tables

#: Layer tables by the column that completes their raw key.
KEY_LINKS = {f"{layer}_{plural}": link for plural, link in (("countries", "link"), ("persons", "person_link"), ("weapons", "weapon_link"))
             for layer in ("raw", "bronze", "silver")}
#: The part of rows whose parents have another key.
STRAYS = -1


class Warehouse:
    """Tables below ``folder``, over those of ``base``. ``parts`` counts for a new folder; an old one keeps its own."""

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None, parts: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.base = base
        self._versions: dict[str, int] = {}
        self._scan_existing()
        self.parts = self._mark("parts") or parts
        self._set_mark("parts", self.parts)

    # -- layout
    def _version_path(self, name: str, v: int) -> str:
        return f"{self.folder}/{name}/v{v:05d}"

    def _append_path(self, name: str, v: int) -> str:
        return f"{self.folder}/{name}/appends-v{v:05d}"

    def _scan_existing(self) -> None:
        """Pick up complete versions left by earlier runs (a version counts once its _SUCCESS exists)."""
        for name in tables.list_names(self.spark, self.folder):
            d = f"{self.folder}/{name}"
            vs = [int(x[1:]) for x in tables.list_names(self.spark, d)
                  if x.startswith("v") and x[1:].isdigit() and tables._exists(self.spark, f"{d}/{x}/_SUCCESS")]
            if vs:
                self._versions[name] = max(vs)

    def version(self, name: str) -> int:
        return self._versions.get(name, 0)

    # -- ids
    def _mark(self, name: str) -> int | None:
        return max(map(int, tables.list_names(self.spark, f"{self.folder}/_marks/{name}")), default=None)

    def _set_mark(self, name: str, value: int) -> None:
        tables.touch(self.spark, f"{self.folder}/_marks/{name}/{value:020d}")

    def high_water(self, name: str) -> int:
        """The highest id that rows of a table have or had."""
        mark = self._mark(name)
        if mark is None:
            mark = keys.max_id(self.read(name), schemas.STORED[name].names[0])
            self._set_mark(name, mark)
        return mark

    def reserve(self, name: str, n: int) -> int:
        """Set ``n`` ids aside and return the number before the first. Those not used stay a gap."""
        mark = self.high_water(name)
        if n:
            self._set_mark(name, mark + n)
        return mark

    # -- reading
    def part_of(self, id_alliance: Column, country_name: Column, link: Column) -> Column:
        """The part that a raw key falls into."""
        return F.pmod(F.xxhash64(id_alliance, country_name, F.coalesce(link, F.lit(""))), F.lit(self.parts)).cast("int")

    def _files(self, name: str, path: str, parts: set[int] | None) -> DataFrame:
        schema = schemas.STORED[name]
        if name not in KEY_LINKS:
            return tables.conform(self.spark.read.schema(schema).parquet(path), schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])).parquet(path)
        if parts is not None:
            rows = rows.filter(F.col("part").isin(STRAYS, *parts))
        return tables.conform(rows, schema)

    def read(self, name: str, parts: set[int] | None = None) -> DataFrame:
        """A table; of a layer only the rows that can matter to keys in ``parts``, if given."""
        v = self.version(name)
        if v:
            df = self._files(name, self._version_path(name, v), parts)
        elif self.base is not None:
            df = tables.read_table(self.spark, self.base, name)
        else:
            df = tables.empty(self.spark, schemas.STORED[name])
        ap = self._append_path(name, v)
        if tables._exists(self.spark, f"{ap}/_SUCCESS"):
            df = df.unionByName(self._files(name, ap, parts))
        return df

    # -- writing
    def _write(self, name: str, rows: DataFrame, mode: str, path: str) -> None:
        """Write rows in their parts; ``stray`` (if there) tells which have parents with another key."""
        schema, layered, seen = schemas.STORED[name], name in KEY_LINKS, Observation()
        out = self._in_parts(name, rows) if layered else tables.conform(rows, schema)
        mark = self.high_water(name)  # ids of rows that a new version lacks stay taken
        out = out.observe(seen, F.max(schema.names[0]).alias("top"))
        out.write.mode(mode).partitionBy(*["part"] * layered).parquet(path)
        # Reserved ids are below the mark; rows that come with ids of their own raise it.
        if (seen.get["top"] or 0) > mark:
            self._set_mark(name, seen.get["top"])

    def _in_parts(self, name: str, rows: DataFrame) -> DataFrame:
        out = tables.conform(rows, T.StructType([*schemas.STORED[name].fields, T.StructField("stray", T.BooleanType())]))
        own = self.part_of(F.col("id_alliance"), F.col("country_name"), F.col(KEY_LINKS[name]))
        out = out.withColumn("part", F.when(F.col("stray"), STRAYS).otherwise(own)).drop("stray")
        # Few files for each part, and large parts in several.
        return out.hint("rebalance", "part")

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (conformed to the table's schema) after the current version."""
        self._write(name, rows, "append", self._append_path(name, self.version(name)))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a whole new version of a table; readers switch to it once complete."""
        v = self.version(name) + 1
        self._write(name, rows, "overwrite", self._version_path(name, v))
        self._versions[name] = v

    def marked_strays(self, rows: DataFrame, raw: DataFrame, bronze: DataFrame | None = None) -> DataFrame:
        """Bronze or silver ``rows`` with ``stray``: whether a parent is missing or has another raw key."""
        link, raw_link = (next(c for c in ("link", "person_link", "weapon_link") if c in df.columns) for df in (rows, raw))
        home = raw.select(F.col("id").alias("raw_id"), self.part_of(F.col("id_alliance"), F.col("country_name"), F.col(raw_link)).alias("_home"))
        stray = ~F.col("_home").eqNullSafe(self.part_of(F.col("id_alliance"), F.col("country_name"), F.col(link)))
        out = rows.join(home, "raw_id", "left")
        if bronze is not None:
            out = out.join(bronze.select(F.col("id").alias("bronze_id"), F.col("raw_id").alias("_via")), "bronze_id", "left")
            stray |= ~F.col("_via").eqNullSafe(F.col("raw_id"))
        return out.select(*rows.columns, stray.alias("stray"))
