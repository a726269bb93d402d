"""Image bytes decoded by Spark's image source, for formats beyond ordinary PNG."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.session import run_folder, ship_package

PIXELS = T.StructType([T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
                       T.StructField("pixels", T.ArrayType(T.IntegerType()))])
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def is_plain_png(content: Column) -> Column:
    """A PNG of 8 or 16 bits a sample, by its header; the rest of the file may still be damaged."""
    depth = F.substring(content, 25, 1)
    return (F.substring(content, 1, 8) == F.lit(PNG_SIGNATURE)) & ((depth == F.lit(b"\x08")) | (depth == F.lit(b"\x10")))


def _rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    """RGB values from the source's rows of grey, BGR or BGRA bytes."""
    out = []
    for raw, n in zip(data, channels):
        values = np.frombuffer(raw, np.uint8).reshape(-1, n)
        out.append((np.repeat(values, 3, axis=1) if n == 1 else values[:, 2::-1]).reshape(-1).astype(np.int32))
    return pd.Series(out)


def read_images(files: DataFrame) -> DataFrame:
    """``digest, width, height, pixels`` of each distinct ``content`` of ``files`` that is an image.

    The source reads files only, so each content is saved once to the shared
    folder, under its SHA-256. What is no image, or a damaged one, gives no row.
    """
    spark = files.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "images")
    uri = re.sub("^file:/+", "/", folder)

    def save(batches):
        store, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch.column("digest").to_pylist(), batch.column("content")):
                store.create_dir(f"{path}/{name[:2]}")
                with store.open_output_stream(f"{path}/{name[:2]}/{name}") as out:
                    out.write(content.as_buffer())
            yield pa.RecordBatch.from_arrays([batch.column("digest")], ["digest"])

    contents = (files.select(F.sha2("content", 256).alias("digest"), "content").where("length(content) > 0")
                .dropDuplicates(["digest"]))
    if not contents.mapInArrow(save, "digest string").count():
        return spark.createDataFrame([], T.StructType([T.StructField("digest", T.StringType()), *PIXELS.fields]))
    source = (spark.read.format("image").option("dropInvalid", "true").option("ignoreCorruptFiles", "true")
              .option("recursiveFileLookup", "true").load(folder))
    rgb = F.pandas_udf(_rgb, T.ArrayType(T.IntegerType()))
    return source.select(F.regexp_extract("image.origin", "[^/]*$", 0).alias("digest"), "image.width", "image.height",
                         rgb("image.data", "image.nChannels").alias("pixels"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length`` of every file under ``root``, hidden ones included, with paths relative to it.

    Spark's own listing leaves out names that begin with a dot or an underscore.
    Here the folders of one level are listed in parallel, then those they hold.
    """
    ship_package(spark)
    uri, out = re.sub("^file:/+", "/", root.rstrip("/")), run_folder(spark, "file-list")

    def entries(batches):
        store, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base))
                yield pa.RecordBatch.from_pydict(
                    {"path": [f"{folder}/{f.base_name}" if folder else f.base_name for f in found],
                     "length": [f.size if f.is_file else None for f in found]},
                    pa.schema([("path", pa.string()), ("length", pa.int64())]))

    level, depth = spark.createDataFrame([("",)], "path string"), 0
    while not level.isEmpty():
        listed = f"{out}/depth={depth}"
        level.repartition(spark.sparkContext.defaultParallelism).mapInArrow(entries, "path string, length bigint").write.parquet(listed)
        level, depth = spark.read.parquet(listed).where("length IS NULL").select("path"), depth + 1
    return spark.read.parquet(out).where("length IS NOT NULL").select("path", "length")


def with_digest(files: DataFrame, root: str) -> DataFrame:
    """``files`` with ``sha256``, the digest of each file's content, read in pieces so that no file is held whole."""
    ship_package(files.sparkSession)
    uri = re.sub("^file:/+", "/", root.rstrip("/"))

    def digest(batches):
        store, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                sha = hashlib.sha256()
                with store.open_input_stream(f"{base}/{path}") as stream:
                    while piece := stream.read(1 << 20):
                        sha.update(piece)
                found.append(sha.hexdigest())
            yield batch.append_column("sha256", pa.array(found, pa.string()))

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(digest, files.schema.add("sha256", "string"))
