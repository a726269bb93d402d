"""Classifier data jobs: exact splits, pixel maths against NumPy, PCA against an eigen-decomposition."""

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from boxwatch.functions.png import decode_png
from boxwatch.operators import dataset as D
from boxwatch.plans.dataset import run_training
from boxwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def files(spark, sf001):
    return read_table(spark, sf001, "photo_files")


@pytest.fixture(scope="module")
def decoded_local(files):
    out = {}
    for r in files.collect():
        name = r.path.lower()
        if r.path.startswith("dataset/") and (name.endswith(".png") or name.endswith(".jpg")):
            img = decode_png(bytes(r.content) if r.content is not None else None)
            if img is not None:
                out[r.path] = img
    return out


def test_split_is_exact_and_depends_on_path_only(spark, files):
    split = D.split_dataset(files)
    counts = split.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("t"))
    for r in counts.collect():
        assert r.t == int(np.floor(0.8 * r.n + 0.5))
    again = D.split_dataset(files.repartition(5, F.rand(3)).orderBy(F.rand(5)))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_decoding_matches_local_decoder(spark, files, decoded_local):
    got = {r.path: r for r in D.decoded_images(files).collect()}
    assert set(got) == set(decoded_local)
    for path, (w, h, px) in decoded_local.items():
        assert (got[path].width, got[path].height) == (w, h)
        assert list(got[path].pixels) == px.reshape(-1).tolist()


def test_screening(spark, files, decoded_local):
    got = {r.path: r for r in D.screen_images(D.decoded_images(files)).collect()}
    for path, (_, _, px) in decoded_local.items():
        v = px.astype(float).reshape(-1)
        assert got[path].mean_value == pytest.approx(v.mean())
        assert got[path].std_value == pytest.approx(v.std(), abs=1e-6)
        assert got[path].keep == (v.mean() >= 32 and v.std() >= 4)


def test_augmentation(spark, files, decoded_local):
    got = {(r.path, r.variant): r for r in D.augment_images(D.decoded_images(files)).collect()}
    for path, (w, h, px) in list(decoded_local.items())[:20]:
        want = {"original": px, "flip": px[:, ::-1], "rot90": np.rot90(px, k=-1),
                "brighter": np.minimum(px.astype(int) + 30, 255)}
        for variant, img in want.items():
            r = got[(path, variant)]
            assert (r.height, r.width) == img.shape[:2]
            assert list(r.pixels) == np.asarray(img).reshape(-1).tolist()


def test_projection_matches_eigenvectors(spark, files, decoded_local):
    got = {r.path: (r.x, r.y) for r in D.project_2d(D.decoded_images(files)).collect()}
    paths = sorted(p for p, (w, h, _) in decoded_local.items() if (w, h) == (16, 16))
    x = np.stack([decoded_local[p][2].reshape(-1) / 255.0 for p in paths])
    c = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(c, rowvar=False))
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    proj = c @ axes
    proj *= np.where(proj[0] < 0, -1.0, 1.0)
    for i, p in enumerate(paths):
        assert got[p] == pytest.approx(tuple(proj[i]), abs=1e-6)


def test_evaluation_counts(spark):
    preds = spark.createDataFrame([("a", "x", "x", 0.9), ("b", "x", "y", 0.6), ("c", "y", "y", 0.8),
                                   ("d", "y", "y", 0.7)], "path string, label string, predicted string, confidence double")
    got = {(r.label, r.predicted): r for r in D.evaluate_classifier(preds).collect()}
    assert got[("x", "x")]["count"] == 1 and got[("x", "y")].recall == 0.5 and got[("y", "y")].recall == 1.0
    assert got[("x", "x")].accuracy == 0.75 and not got[("x", "x")].passed


def test_classifier_quality_and_reruns(spark, data_dir):
    files = read_table(spark, os.path.join(data_dir, "sf0.1"), "photo_files")
    images, split = D.decoded_images(files), D.split_dataset(files)
    first = D.train_classifier(images, split)
    rows = first.collect()
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.85
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)
    again = D.train_classifier(images, split).collect()
    assert sorted((r.path, r.predicted) for r in rows) == sorted((r.path, r.predicted) for r in again)


def test_classifier_dataset_drops_repeated_content(spark, files):
    out = D.classifier_dataset(files)
    images = D.decoded_images(files).withColumn("d", F.sha2("content", 256))
    assert out.count() == images.select("label", "d").distinct().count()


def test_images_of_other_sizes_are_scaled(spark):
    rows = [("a", 16, 16, [7] * 768), ("b", 48, 32, [9] * (48 * 32 * 3)), ("c", 5, 8, [200] * 120)]
    images = spark.createDataFrame(rows, "path string, width int, height int, pixels array<int>")
    got = {r.path: r.pixels for r in D.resized(images, 16).collect()}
    assert got == {"a": [7] * 768, "b": [9] * 768, "c": [200] * 768}


def test_images_leave_python_in_small_pieces():
    rows = [{"path": f"p{i}", "width": 2, "height": 3, "pixels": [i % 256] * 18} for i in range(400)]
    pieces = list(D.in_pieces([pa.RecordBatch.from_pylist(rows)], ["features"], lambda b: D.scaled_values(b, 96)))
    assert max(piece.nbytes for piece in pieces) < 20_000_000
    features = [r for piece in pieces for r in zip(piece["path"].to_pylist(), piece["features"])]
    assert [(p, len(f), round(f[0].as_py() * 255)) for p, f in features] == [(f"p{i}", 27648, i % 256) for i in range(400)]


def encoded(spark, kind, colour, size=(16, 12)):
    """An image of one colour in the format ``kind``, written by the JVM."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(*size, 1)
    for x in range(size[0]):
        for y in range(size[1]):
            image.setRGB(x, y, colour)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def test_camera_photos_and_other_formats(spark):
    photo = encoded(spark, "jpg", 0xC86432)
    deep = b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body)) for kind, body in [
            (b"IHDR", struct.pack(">IIBBBBB", 2, 1, 16, 2, 0, 0, 0)),
            (b"IDAT", zlib.compress(b"\0" + struct.pack(">6H", 256, 512, 768, 65535, 0, 255))), (b"IEND", b"")])
    data = {"a/img_1.jpg": photo, "b/img_1.jpg": photo, "a/img_2.png": encoded(spark, "bmp", 0x010203),
            "a/img_3.png": deep, "a/img_4.jpg": b"no image", "a/img_5.jpg": photo[:60], "a/img_6.jpg": b"", "a/img_7.png": None}
    files = spark.createDataFrame([(f"dataset/{path}", None, len(body or b""), body) for path, body in data.items()],
                                  "path string, modified timestamp, length long, content binary")
    got = {r.path[8:]: r for r in D.decoded_images(files).collect()}
    assert set(got) == {"a/img_1.jpg", "b/img_1.jpg", "a/img_2.png", "a/img_3.png"}
    assert (got["b/img_1.jpg"].width, got["b/img_1.jpg"].height) == (16, 12)
    assert np.abs(np.array(got["a/img_1.jpg"].pixels).reshape(-1, 3) - [200, 100, 50]).max() <= 4
    assert got["a/img_2.png"].pixels == [1, 2, 3] * 192
    assert got["a/img_3.png"].pixels == [1, 2, 3, 255, 0, 0]


def test_labelling_captures_with_a_saved_model(spark, tmp_path):
    """Made-up photos: reddish ones are ``red``, bluish ones ``blue``; one blue photo is also filed under red."""
    data = [(f"dataset/{label}/img_{i:05}.png", encoded(spark, "png", base + 0x010101 * i, (16, 16)))
            for label, base in (("red", 0xC02020), ("blue", 0x2020C0)) for i in range(12)]
    data.append(("dataset/red/img_00090.png", data[15][1]))
    shots = {"captures/00ff/a.png": data[15][1], "captures/00ff/b.PNG": data[15][1],
             "captures/xyz/c.jpg": encoded(spark, "jpg", 0xC12222, (40, 30)), "captures/1/d.txt": data[0][1],
             "captures/1/e.png": b"no image", "other/1/f.png": data[0][1]}
    files = spark.createDataFrame([(path, None, len(body), body) for path, body in [*data, *shots.items()]],
                                  "path string, modified timestamp, length long, content binary")
    model = str(tmp_path / "model")
    run_training(files, model)
    got = {r.path: r for r in D.label_captures(D.captured_photos(files), PipelineModel.load(model)).collect()}
    assert {p: (r.device_id, r.label, r.certain) for p, r in got.items()} == {
        "captures/00ff/a.png": (255, "blue", True), "captures/00ff/b.PNG": (255, "blue", True),
        "captures/xyz/c.jpg": (None, "red", True)}
    assert got["captures/00ff/a.png"].confidence == got["captures/00ff/b.PNG"].confidence
