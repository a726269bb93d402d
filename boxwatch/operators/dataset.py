"""Classifier data jobs over image files: catalog, audit, split, decode, screen, augment, learn.

Image files are rows ``(path, modified, length, content)``.  The labelled
set lives under ``dataset/<label>/``; device captures under
``captures/<device>/``.  Pixel decoding runs in Arrow batches inside tasks;
everything after it (screening, augmentation, features) is column work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.config import DatasetRules
from boxwatch.functions.png import decode_png
from boxwatch.session import ship_package
from boxwatch.sources.images import PIXELS as DECODED
from boxwatch.sources.images import is_plain_png, read_images

# Pixel values that a Python task gathers before it hands the images on.
HELD_VALUES = 1 << 22
NUMBERED = r"^(img|photo)_([0-9]+)\.(jpg|png)$"


def global_values(one_row: DataFrame) -> dict:
    """The values of a global aggregate (one row) as literals for later expressions.

    Only that single row reaches the driver; attaching it by a join would
    pair it with every row.
    """
    row = one_row.first()
    return {k: F.lit(v) for k, v in row.asDict().items()}


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def image_catalog(files: DataFrame) -> DataFrame:
    """Numbered image files with their folder, label, number and the folder's next free number."""
    name = file_name(F.col("path"))
    listed = (files.select("path", "length")
              .filter(name.rlike(NUMBERED))
              .withColumn("_dir", F.regexp_replace("path", "/[^/]*$", ""))
              .withColumn("folder", F.substring_index("_dir", "/", -1))
              .withColumn("label", F.when(F.col("path").startswith("dataset/"), F.col("folder")))
              .withColumn("number", F.regexp_extract(name, NUMBERED, 2).cast("long")))
    top = listed.groupBy("_dir").agg((F.max("number") + 1).alias("next_free"))
    return listed.join(top, "_dir").select("path", "folder", "label", "number", "next_free", "length")


def labelled_files(files: DataFrame) -> DataFrame:
    """Files of the labelled set with their ``label`` folder."""
    parts = F.split(F.col("path"), "/")
    return (files.filter(F.col("path").startswith("dataset/") & (F.size(parts) >= 3))
            .withColumn("label", parts[1]))


def is_image_name(path: Column) -> Column:
    return F.lower(path).rlike(r"\.(jpg|png)$")


def audit_dataset(files: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Per label: files, images, wrong formats, oversize and empty images, count and balance checks."""
    img = is_image_name(F.col("path"))
    per = (labelled_files(files).groupBy("label").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(img).alias("images"),
        F.count_if(img & (F.col("length") > rules.max_bytes)).alias("oversize"),
        F.count_if(img & (F.col("length") == 0)).alias("empty")))
    most = global_values(per.agg(F.max("images").alias("_most")))["_most"]
    return (per
            .select("label", "files", "images", (F.col("files") - F.col("images")).alias("bad_format"),
                    "oversize", "empty", (F.col("images") >= rules.min_per_class).alias("enough"),
                    F.try_divide(most.cast("double"), F.col("images")).alias("imbalance"))
            .withColumn("balanced", F.col("imbalance") <= rules.max_imbalance))


def exact_split(df: DataFrame, fraction: float = 0.8, group: str = "label", key: str = "path",
                bits: int = 16) -> DataFrame:
    """Add ``split``: exactly ``round(fraction * n)`` rows of each group are ``train``, chosen by ``key`` only.

    Rows are ordered by a hash of the key.  The cut is found without
    sorting a whole group: rows are counted per hash bucket (the top
    ``bits`` bits), bucket counts are summed in order, and only the one
    bucket that holds the cut is ranked row by row.
    """
    h = F.xxhash64(F.col(key))
    rows = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - bits))
    counts = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(group).orderBy("_bucket")
    totals = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
              .withColumn("_k", F.floor(F.col("_n") * fraction + 0.5)))
    ranked = (rows.join(totals.select(group, "_bucket", "_before", "_k"), [group, "_bucket"])
              .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_h", key))))
    return (ranked.withColumn("split", F.when(F.col("_before") + F.col("_r") <= F.col("_k"), "train")
                              .otherwise("test"))
            .drop("_h", "_bucket", "_before", "_k", "_r"))


def split_dataset(files: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Non-empty labelled images split train/test per label, reproducibly from the path."""
    images = labelled_files(files).filter(is_image_name(F.col("path")) & (F.col("length") > 0))
    return exact_split(images.select("path", "label"), rules.train_fraction).select("path", "label", "split")


def _with_columns(batch: pa.RecordBatch, found: list[tuple | None], names: list[str]) -> pa.RecordBatch:
    """Rows of ``batch`` that have values in ``found``, with those values; the last of each is an array."""
    kept = [i for i, values in enumerate(found) if values is not None]
    *numbers, arrays = zip(*(found[i] for i in kept))
    ends = pa.array(np.cumsum([0, *map(len, arrays)], dtype=np.int32))
    columns = [*(pa.array(n, pa.int32()) for n in numbers), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays)))]
    return pa.RecordBatch.from_arrays([*batch.take(pa.array(kept)).columns, *columns], [*batch.schema.names, *names])


def in_pieces(batches: Iterator[pa.RecordBatch], names: list[str], values: Callable) -> Iterator[pa.RecordBatch]:
    """``batches`` with the columns ``names``, from ``values(batch)``: a tuple for each row, or None to drop it.

    Rows are handed on as soon as their arrays hold ``HELD_VALUES`` values, so the
    memory this takes depends neither on the number of images nor on their sizes.
    """
    for batch in batches:
        start, found, held = 0, [], 0
        for i, row in enumerate(values(batch), 1):
            found.append(row)
            held += len(row[-1]) if row else 0
            if held and (held >= HELD_VALUES or i == batch.num_rows):
                yield _with_columns(batch.slice(start, i - start), found, names)
                start, found, held = i, [], 0


def _per_image(images: DataFrame, added: T.StructType, values: Callable) -> DataFrame:
    ship_package(images.sparkSession)
    return images.mapInArrow(lambda batches: in_pieces(batches, added.names, values),
                             T.StructType([*images.schema.fields, *added.fields]))


def _decode(batch: pa.RecordBatch):
    for content in batch.column("content"):
        image = decode_png(content.as_py())
        yield image and (image[0], image[1], image[2].reshape(-1).astype(np.int32))


def decoded(images: DataFrame) -> DataFrame:
    """The rows of ``images`` whose ``content`` decodes, with ``width``, ``height`` and ``pixels``.

    Ordinary PNGs are decoded where they are; JPEGs and all other contents go through Spark's image source.
    """
    plain = F.coalesce(is_plain_png(F.col("content")), F.lit(False))
    columns = [*images.columns, "width", "height", "pixels"]
    native = _per_image(images.filter(plain), DECODED, _decode)
    others = images.filter(~plain)
    read = others.withColumn("digest", F.sha2("content", 256)).join(read_images(others), "digest")
    return native.select(columns).union(read.select(columns))


def decoded_images(files: DataFrame) -> DataFrame:
    """Labelled images whose content decodes: ``path, label, width, height, pixels, content``."""
    images = labelled_files(files).filter(is_image_name(F.col("path")))
    return (decoded(images.select("path", "label", "content"))
            .select("path", "label", "width", "height", "pixels", "content"))


def classifier_dataset(files: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Distinct decodable images per label (first path of a repeated content wins), split 80/20."""
    return classifier_dataset_from(decoded_images(files), rules)


def classifier_dataset_from(decoded: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """:func:`classifier_dataset` over already decoded images (with their ``content``)."""
    images = decoded.withColumn("_digest", F.sha2(F.col("content"), 256))
    first = images.groupBy("label", "_digest").agg(F.min("path").alias("path"))
    unique = images.join(first, ["label", "_digest", "path"], "left_semi")
    return exact_split(unique.select("path", "label", "width", "height"), rules.train_fraction) \
        .select("path", "label", "split", "width", "height")


def screen_images(images: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Mean and population std of all channel values; dark and flat frames are not kept."""
    n = F.size("pixels").cast("double")
    total = F.aggregate("pixels", F.lit(0).cast("double"), lambda acc, x: acc + x)
    squares = F.aggregate("pixels", F.lit(0).cast("double"), lambda acc, x: acc + x.cast("double") * x)
    out = (images.withColumn("mean_value", total / n)
           .withColumn("std_value", F.sqrt(F.greatest(F.lit(0.0), squares / n - F.col("mean_value") ** 2))))
    return (out.withColumn("dark", F.col("mean_value") < rules.dark_mean)
            .withColumn("flat", F.col("std_value") < rules.flat_std)
            .withColumn("keep", ~F.col("dark") & ~F.col("flat"))
            .select("path", "mean_value", "std_value", "dark", "flat", "keep"))


def _variant(pixels: Column, source) -> Column:
    """Pixels of a geometric variant; ``source(p, ch)`` gives the input value index of output pixel p."""
    return F.transform(F.sequence(F.lit(0), F.size(pixels) - 1),
                       lambda i: F.element_at(pixels, (source(F.floor(i / 3), i % 3) + 1).cast("int")))


def augment_images(images: DataFrame, brighten: int = 30) -> DataFrame:
    """Original, mirrored, rotated (90 degrees clockwise) and brightened copy of every image."""
    w, h, px = F.col("width"), F.col("height"), F.col("pixels")
    # mirror: output pixel (r, c) comes from (r, w - 1 - c)
    flip = _variant(px, lambda p, ch: ((F.floor(p / w) * w) + (w - 1 - p % w)) * 3 + ch)
    # clockwise turn: output is h wide and w high; output (r, c) comes from (h - 1 - c, r)
    rot = _variant(px, lambda p, ch: ((h - 1 - p % h) * w + F.floor(p / h)) * 3 + ch)
    bright = F.transform(px, lambda x: F.least(x + brighten, F.lit(255)))
    variants = F.array(
        F.struct(F.lit("original").alias("variant"), w.alias("width"), h.alias("height"), px.alias("pixels")),
        F.struct(F.lit("flip").alias("variant"), w.alias("width"), h.alias("height"), flip.alias("pixels")),
        F.struct(F.lit("rot90").alias("variant"), h.alias("width"), w.alias("height"), rot.alias("pixels")),
        F.struct(F.lit("brighter").alias("variant"), w.alias("width"), h.alias("height"), bright.alias("pixels")))
    return (images.select("path", "label", F.explode(variants).alias("v"))
            .select("path", "v.variant", "label", F.col("v.width").cast("int").alias("width"),
                    F.col("v.height").cast("int").alias("height"), F.col("v.pixels").cast("array<int>").alias("pixels")))


def _scaled(w: int, h: int, pixels: np.ndarray, size: int) -> np.ndarray:
    """Pixels scaled so that the short side is ``size``, then centre-cropped square, as values in 0-1."""
    img = pixels.astype(np.float32).reshape(h, w, 3)
    scale = size / min(w, h)
    new_w, new_h = max(size, round(w * scale)), max(size, round(h * scale))
    left, top = (new_w - size) // 2, (new_h - size) // 2
    cols = np.minimum(((np.arange(size) + left + 0.5) / scale).astype(int), w - 1)
    rows = np.minimum(((np.arange(size) + top + 0.5) / scale).astype(int), h - 1)
    return (img[rows][:, cols] / 255.0).reshape(-1)


def scaled_values(batch: pa.RecordBatch, size: int):
    for w, h, pixels in zip(*(batch.column(c) for c in ("width", "height", "pixels"))):
        yield (_scaled(w.as_py(), h.as_py(), pixels.values.to_numpy(), size),)


def _with_scaled(images: DataFrame, size: int, name: str) -> DataFrame:
    """``images`` with the column ``name``, their pixels at ``size`` x ``size``."""
    return _per_image(images, T.StructType([T.StructField(name, T.ArrayType(T.FloatType()))]),
                      lambda batch: scaled_values(batch, size))


def image_features(images: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Each image scaled so its short side is ``image_size``, centre-cropped square, as RGB values in 0-1."""
    size = rules.image_size
    scaled = _with_scaled(images.select("path", "label", "width", "height", "pixels"), size, "features")
    return scaled.select("path", "label", F.lit(size).alias("width"), F.lit(size).alias("height"), "features")


def resized(images: DataFrame, size: int) -> DataFrame:
    """Images with ``pixels`` of ``size`` x ``size``; those of another size are scaled and centre-cropped."""
    fits = (F.col("width") == size) & (F.col("height") == size)
    scaled = F.transform("_scaled", lambda x: F.round(x * 255).cast("int"))
    return (_with_scaled(images, size, "_scaled")
            .withColumn("pixels", F.when(fits, F.col("pixels")).otherwise(scaled)).drop("_scaled"))


def pixel_vectors(images: DataFrame) -> DataFrame:
    """16x16 images as ``features`` vectors of RGB values scaled to 0-1."""
    return (images.filter((F.col("width") == 16) & (F.col("height") == 16))
            .withColumn("features", array_to_vector(F.transform("pixels", lambda x: x / 255.0))))


def project_2d(images: DataFrame) -> DataFrame:
    """Coordinates on the first two principal components of the centred pixel vectors.

    MLlib computes the covariance with a distributed aggregate (its size
    depends on the 768 dimensions, not on the number of images).  Each
    axis's sign puts the image with the smallest path on its non-negative side.
    """
    vecs = pixel_vectors(images).select("path", "label", "features").persist()
    model = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="_centred", withMean=True, withStd=False),
        PCA(k=2, inputCol="_centred", outputCol="_pc")]).fit(vecs)
    coords = model.transform(vecs).withColumn("_xy", vector_to_array("_pc"))
    anchor = coords.agg(F.min_by("_xy", "path").alias("_a"))
    signs = global_values(anchor.select(F.when(F.col("_a")[0] < 0, -1.0).otherwise(1.0).alias("sx"),
                                        F.when(F.col("_a")[1] < 0, -1.0).otherwise(1.0).alias("sy")))
    return coords.select("path", "label", (F.col("_xy")[0] * signs["sx"]).alias("x"),
                         (F.col("_xy")[1] * signs["sy"]).alias("y"))


def colour_features(images: DataFrame) -> DataFrame:
    """Pixel values plus per-channel means and standard deviations, as one feature vector."""
    px = F.col("pixels")
    stats = []
    for ch in range(3):
        chan = F.filter(px, lambda x, i: i % 3 == ch)
        n = F.size(chan).cast("double")
        mean = F.aggregate(chan, F.lit(0.0), lambda a, x: a + x) / n
        sq = F.aggregate(chan, F.lit(0.0), lambda a, x: a + x.cast("double") * x) / n
        stats += [mean / 255.0, F.sqrt(F.greatest(F.lit(0.0), sq - mean * mean)) / 255.0]
    values = F.concat(F.transform(px, lambda x: x / 255.0), F.array(*stats))
    return images.withColumn("features", array_to_vector(values))


def fit_classifier(train: DataFrame, max_iter: int = 60, reg: float = 0.01) -> PipelineModel:
    """Multinomial logistic regression on ``features`` and ``label``.

    L-BFGS on a fixed data set is deterministic, so reruns give the same model up to rounding.
    """
    indexer = StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="_y", family="multinomial",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, lr]).fit(train)


def classified(model: PipelineModel, images: DataFrame) -> DataFrame:
    """``images`` with the ``predicted`` label of their ``features`` and its ``confidence``."""
    names = F.array(*[F.lit(x) for x in model.stages[0].labels])
    scored = model.stages[1].transform(images)
    return (scored.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1))
            .withColumn("confidence", F.array_max(vector_to_array("probability")))
            .select(*images.columns, "predicted", "confidence"))


def train_classifier(images: DataFrame, split: DataFrame, max_iter: int = 60, reg: float = 0.01) -> DataFrame:
    """Predicted label and confidence of each test image from a classifier of the train split."""
    # The optimiser makes one pass per iteration; the persisted features keep
    # those passes from decoding the images again.
    data = (colour_features(resized(images, 16)).join(split.select("path", "split"), "path")
            .select("path", "label", "split", "features").persist())
    model = fit_classifier(data.filter(F.col("split") == "train"), max_iter, reg)
    return (classified(model, data.filter(F.col("split") == "test"))
            .select("path", "label", "predicted", "confidence"))


def undisputed(images: DataFrame) -> DataFrame:
    """Images whose content is filed under one label only; misfiled copies would teach both labels."""
    disputed = (images.groupBy(F.sha2("content", 256).alias("_digest"))
                .agg(F.count_distinct("label").alias("_labels")).filter("_labels > 1"))
    return images.withColumn("_digest", F.sha2("content", 256)).join(disputed, "_digest", "left_anti").drop("_digest")


def captured_photos(files: DataFrame) -> DataFrame:
    """The devices' own photos, ``captures/<device in hexadecimal>/<name>``: ``path, device_id, content``."""
    part = F.split("path", "/")
    device = F.when(part[1].rlike("^[0-9a-fA-F]{1,16}$"), F.conv(part[1], 16, 10).try_cast("long"))
    return (files.filter((part[0] == "captures") & (F.size(part) == 3) & is_image_name(F.col("path")))
            .select("path", device.alias("device_id"), "content"))


def label_captures(photos: DataFrame, model: PipelineModel, min_confidence: float = 0.6) -> DataFrame:
    """What a saved classifier sees in the captured photos; ``certain`` from ``min_confidence`` on.

    Confidence is rounded, so that equal photos get equal rows in every run.
    """
    images = colour_features(resized(decoded(photos), 16)).select("path", "device_id", "features")
    return (classified(model, images).withColumn("confidence", F.round("confidence", 6))
            .select("path", "device_id", F.col("predicted").alias("label"), "confidence",
                    (F.col("confidence") >= min_confidence).alias("certain")))


def evaluate_classifier(predictions: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Confusion counts with per-label recall and overall accuracy against the pass mark."""
    pairs = predictions.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("count"))
    per_label = pairs.groupBy("label").agg(
        F.sum("count").alias("label_total"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("count")).otherwise(0)).alias("_hit"))
    overall = global_values(pairs.agg((F.sum(F.when(F.col("label") == F.col("predicted"), F.col("count"))
                                             .otherwise(0)) / F.sum("count")).alias("accuracy")))["accuracy"]
    return (pairs.join(per_label, "label")
            .select("label", "predicted", "count", "label_total",
                    (F.col("_hit") / F.col("label_total")).alias("recall"), overall.cast("double").alias("accuracy"),
                    (overall > rules.pass_accuracy).alias("passed")))


def duplicate_photos(files: DataFrame) -> DataFrame:
    """Contents that several of ``files (path, length, sha256)`` share, with their paths and labels.

    Copies filed under more than one label are a ``conflict``: a classifier would
    learn from one of them that a photo shows another animal.
    """
    label = F.when(F.col("path").startswith("dataset/") & (F.size(F.split("path", "/")) >= 3), F.split("path", "/")[1])
    return (files.groupBy("sha256", "length")
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths"),
                 F.array_sort(F.collect_set(label)).alias("labels"))
            .where("copies > 1").select("sha256", "length", "copies", "paths", "labels", (F.size("labels") > 1).alias("conflict")))
