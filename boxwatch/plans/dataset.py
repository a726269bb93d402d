"""Jobs preparing and evaluating the image classifier's data set."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.operators import dataset as D
from boxwatch.session import run_folder
from boxwatch.sources.images import list_files, with_digest
from boxwatch.sources.tables import read_table

IMAGE_CATALOG_SQL = r"""
WITH f AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS name,
                  regexp_replace(path, '/[^/]*$', '') AS dir FROM photo_files),
  l AS (SELECT *, regexp_extract(dir, '[^/]*$') AS folder,
               CAST(regexp_extract(name, '^(img|photo)_([0-9]+)\.(jpg|png)$', 2) AS BIGINT) AS number
        FROM f WHERE regexp_full_match(name, '(img|photo)_[0-9]+\.(jpg|png)'))
SELECT path, folder, CASE WHEN starts_with(path, 'dataset/') THEN folder END AS label, number,
       max(number) OVER (PARTITION BY dir) + 1 AS next_free, length
FROM l"""

AUDIT_DATASET_SQL = r"""
WITH f AS (SELECT *, split_part(path, '/', 2) AS label,
                  regexp_matches(lower(path), '\.(jpg|png)$') AS img
           FROM photo_files WHERE starts_with(path, 'dataset/') AND len(string_split(path, '/')) >= 3),
  p AS (SELECT label, count(*) AS files, count(*) FILTER (WHERE img) AS images,
               count(*) FILTER (WHERE img AND length > 5242880) AS oversize,
               count(*) FILTER (WHERE img AND length = 0) AS empty FROM f GROUP BY label)
SELECT label, files, images, files - images AS bad_format, oversize, empty, images >= 150 AS enough,
       CASE WHEN images > 0 THEN CAST(max(images) OVER () AS DOUBLE) / images END AS imbalance,
       CASE WHEN images > 0 THEN CAST(max(images) OVER () AS DOUBLE) / images <= 2 END AS balanced
FROM p"""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_files")


def image_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered image files with folder label, number and next free number per folder."""
    return D.image_catalog(_files(spark, folder))


def audit_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class counts, balance, formats and sizes of the labelled image set."""
    return D.audit_dataset(_files(spark, folder))


def split_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled images split 80/20 into train and test within each label."""
    return D.split_dataset(_files(spark, folder))


def run_classifier_dataset(files: DataFrame, out: str) -> dict[str, str]:
    """Catalog, audit, quarantine and the train/test sets of the labelled images, written under ``out``.

    Decoding runs once: the decoded, de-duplicated and split set is written
    first and everything else reads it back.
    """
    spark = files.sparkSession
    paths = {n: os.path.join(out, n) for n in ("catalog", "audit", "quarantine", "split", "train", "test")}
    D.image_catalog(files).write.mode("errorifexists").parquet(paths["catalog"])
    D.audit_dataset(files).write.mode("errorifexists").parquet(paths["audit"])
    labelled = D.labelled_files(files)
    decoded = D.decoded_images(files).select("path", "label", "width", "height", "pixels", "content")
    decoded.write.mode("errorifexists").parquet(os.path.join(out, "decoded"))
    decoded = spark.read.parquet(os.path.join(out, "decoded"))
    (labelled.join(decoded.select("path"), "path", "left_anti")
     .select("path", "label", "length").write.mode("errorifexists").parquet(paths["quarantine"]))
    D.classifier_dataset_from(decoded).write.mode("errorifexists").parquet(paths["split"])
    split = spark.read.parquet(paths["split"])
    for part in ("train", "test"):
        (decoded.join(split.filter(F.col("split") == part).select("path"), "path", "left_semi")
         .select("path", "label", "width", "height", "pixels")
         .write.mode("errorifexists").partitionBy("label").parquet(paths[part]))
    return paths


def classifier_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled image set prepared end to end: catalogued, audited, de-duplicated and split."""
    paths = run_classifier_dataset(_files(spark, folder), run_folder(spark, "classifier_dataset"))
    return spark.read.parquet(paths["split"]).select("path", "label", "split", "width", "height")


def image_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled image resized to 96 pixels on its short side, cropped square, as RGB values."""
    return D.image_features(D.decoded_images(_files(spark, folder)))


def screen_images(spark: SparkSession, folder: str) -> DataFrame:
    """Dark and featureless frames of the labelled set marked for removal."""
    return D.screen_images(D.decoded_images(_files(spark, folder)))


def augment_images(spark: SparkSession, folder: str) -> DataFrame:
    """Flipped, rotated and brightened copies of every labelled image."""
    return D.augment_images(D.decoded_images(_files(spark, folder)))


def project_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled images on their first two principal components."""
    return D.project_2d(D.decoded_images(_files(spark, folder)))


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted label and confidence of each test image from a classifier trained on the train split."""
    files = _files(spark, folder)
    return D.train_classifier(D.decoded_images(files), D.split_dataset(files))


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, per-label recall and accuracy of the classifier's test predictions."""
    return D.evaluate_classifier(train_classifier(spark, folder))


def duplicate_photos(spark: SparkSession, root: str) -> DataFrame:
    """Photo files under the folder ``root`` that are stored more than once, and those with conflicting labels.

    Only files whose length another one has are read.
    """
    photos = list_files(spark, root).where(D.is_image_name(F.col("path")) & (F.col("length") > 0))
    shared = photos.groupBy("length").count().where("count > 1").select("length")
    return D.duplicate_photos(with_digest(photos.join(shared, "length", "left_semi"), root))


def run_training(files: DataFrame, path: str) -> None:
    """Train the classifier on the labelled set's train images and save it at ``path``."""
    images = D.decoded_images(files).persist()
    split = D.classifier_dataset_from(images).filter(F.col("split") == "train").select("path")
    train = (D.colour_features(D.resized(D.undisputed(images).join(split, "path", "left_semi"), 16))
             .select("label", "features").persist())
    try:
        D.fit_classifier(train).write().save(path)
    finally:
        train.unpersist()
        images.unpersist()


def label_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The devices' own photos, labelled by a classifier trained on the labelled image set."""
    model = os.path.join(run_folder(spark, "label_captures"), "model")
    run_training(_files(spark, folder), model)
    return D.label_captures(D.captured_photos(_files(spark, folder)), PipelineModel.load(model))
