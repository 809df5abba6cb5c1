"""What streaming jobs keep on shared storage: batches that appear whole or not at all.

A batch is written below ``staging`` and moved to its place in one rename, so readers never see half of
it, and a job that failed in between simply writes it again. A batch that is in place is never repeated.
The file system must rename folders atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.session import file_system


class BatchStore:
    """Batches of several tables below one folder, each in ``batches/batch=<number>/table=<name>``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.files, self.root = file_system(self.folder)
        for name in ("staging", "batches"):
            self.files.create_dir(f"{self.root}/{name}")

    def exists(self, path: str) -> bool:
        return self.files.get_file_info(f"{self.root}/{path}").type != fs.FileType.NotFound

    def publish(self, batch_id: int, write: Callable[[str], None]) -> None:
        """Lets ``write`` fill a new folder and puts it in place as batch ``batch_id``, unless that is there already."""
        place = f"batches/batch={batch_id}"
        if self.exists(place):
            return
        staged = f"staging/{uuid.uuid4().hex}"
        self.files.create_dir(f"{self.root}/{staged}")
        write(f"{self.folder}/{staged}")
        self.files.move(f"{self.root}/{staged}", f"{self.root}/{place}")

    def read(self, spark: SparkSession, table: str, schema) -> DataFrame:
        """All rows of a table in the batches published so far. ``schema`` may name columns that divide the table."""
        batches = self.files.get_file_info(fs.FileSelector(f"{self.root}/batches"))
        if not batches:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema).option("basePath", f"{self.folder}/batches")
        return reader.parquet(f"{self.folder}/batches/batch=*/table={table}").drop("batch", "table")


class KeyedTable:
    """A table with one row per key, in parts by the key's hash.

    Each batch writes the parts that it changes, and a version: for every part, the batch that holds it.
    Both appear in one rename, so readers see the old table or the new one. Parts that newer ones
    replace are kept; nothing that a reader may have open is deleted.
    """

    VERSION = "_version.json"

    def __init__(self, folder: str, parts: int = 64):
        self.store, self.parts = BatchStore(folder), parts

    def version(self) -> dict[int, int]:
        """The batch that holds each part."""
        places = self.store.files.get_file_info(fs.FileSelector(f"{self.store.root}/batches"))
        if not places:
            return {}
        newest = max(places, key=lambda p: int(p.base_name.partition("=")[2]))
        with self.store.files.open_input_stream(f"{newest.path}/{self.VERSION}") as f:
            written = json.loads(f.read())
        self.parts = written["parts"]
        return {int(part): batch for part, batch in written["batches"].items()}

    def read(self, spark: SparkSession, schema, only: set[int] | None = None) -> DataFrame:
        """The current rows, of all parts or ``only`` some."""
        held = {part: batch for part, batch in self.version().items() if only is None or part in only}
        if not held:
            return spark.createDataFrame([], schema)
        base = f"{self.store.folder}/batches"
        paths = [f"{base}/batch={batch}/table=rows/part={part}" for part, batch in held.items()]
        return spark.read.schema(schema).option("basePath", base).parquet(*paths).drop("batch", "table", "part")

    def upsert(self, rows: DataFrame, key: str, order: Sequence[str], batch_id: int) -> None:
        """Puts each key's newest row, by the largest ``order``, in place of the one the table has if it is newer."""
        spark = rows.sparkSession
        rest = [c for c in rows.columns if c != key and c not in order]

        def newest(df: DataFrame) -> DataFrame:
            best = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("best"))
            return best.select(*(F.col(c) if c == key else F.col("best")[c].alias(c) for c in rows.columns))

        def write(folder: str) -> None:
            held = self.version()
            part = F.pmod(F.hash(key), F.lit(self.parts)).alias("part")
            new = newest(rows).persist()
            changed = {r.part for r in new.select(part).distinct().collect()}  # at most ``parts`` numbers
            merged = newest(new.unionByName(self.read(spark, rows.schema, changed)))
            merged.select("*", part).repartition("part").write.partitionBy("part").parquet(f"{folder}/table=rows")
            new.unpersist()
            version = {"parts": self.parts, "batches": held | dict.fromkeys(changed, batch_id)}
            files, path = file_system(folder)
            with files.open_output_stream(f"{path}/{self.VERSION}") as f:
                f.write(json.dumps(version).encode())

        self.store.publish(batch_id, write)
