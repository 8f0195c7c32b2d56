"""Image archive jobs: locate files, decode thumbnails, image features, decode failures.

Decoding is the one step that needs Python; it runs in ``mapInArrow`` over the
archive table with only ``path`` and ``content`` read. A large archive is
decoded where it is read, so file bytes are not shuffled and only the 18
features (or the thumbnail) travel on; cases are attached afterwards by a join
on the expected path.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import IMAGE_EXTENSION, IMAGE_ROOT, THUMBNAIL_SIDE
from groupaudit.functions.imaging import channel_statistics, decode_png_rgb, resize_rgb
from groupaudit.functions.jpeg import JPEG_SIGNATURE, decode_jpeg_rgb
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_COUNT = 18

#: Images decoded at a time. Spark hands over thousands, whose thumbnails would take a gigabyte.
IMAGES_AT_ONCE = 64

#: The most that one task decodes, so that a larger archive takes more tasks and not longer ones.
IMAGES_PER_TASK = 4_000
BYTES_PER_TASK = 32 << 20


def expected_path(root: str = IMAGE_ROOT, extension: str = IMAGE_EXTENSION):
    """Archive path of a case: ``<root>/<split>/<image><extension>``, ids used as stored."""
    return F.concat(F.lit(root.rstrip("/") + "/"), F.col("split"), F.lit("/"), F.col("image"), F.lit(extension))


def image_files_of_kind(files: DataFrame, extension: str = IMAGE_EXTENSION) -> DataFrame:
    """Archive rows whose path ends in ``extension`` (case-sensitive); pushed down to the scan."""
    return files.filter(F.col("path").endswith(extension))


def _list_column(values: np.ndarray, valid: np.ndarray) -> pa.Array:
    """An Arrow ``list<double>`` column from an ``(n, width)`` array; rows where ``valid`` is false are null."""
    n, width = values.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)), mask=pa.array(~valid))


def decode_rgb(content: bytes | None) -> np.ndarray | None:
    """Decode PNG or JPEG bytes to an ``(h, w, 3)`` uint8 array, or None; the name of a file does not matter."""
    return decode_jpeg_rgb(content) if content and content[:3] == JPEG_SIGNATURE else decode_png_rgb(content)


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``IMAGES_AT_ONCE``, so that a worker's memory does not follow Spark's batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, IMAGES_AT_ONCE):
            yield batch.slice(start, IMAGES_AT_ONCE)


def _decode_batches(side: int, with_pixels: bool):
    pixels_per_image = side * side

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            contents = batch.column("content").to_pylist()
            n = len(contents)
            statuses = []
            thumbs = np.zeros((n, pixels_per_image, 3))
            valid = np.zeros(n, dtype=bool)
            for i, content in enumerate(contents):
                if not content:
                    statuses.append("empty")
                    continue
                rgb = decode_rgb(content)
                if rgb is None:
                    statuses.append("undecodable")
                    continue
                statuses.append("ok")
                thumbs[i] = resize_rgb(rgb, side).reshape(-1, 3) / 255.0
                valid[i] = True
            features = np.zeros((n, FEATURE_COUNT))
            if valid.any():
                features[valid] = channel_statistics(thumbs[valid])
            columns = [batch.column("path"), pa.array(statuses, pa.string()), _list_column(features, valid)]
            names = ["path", "decode_status", "features"]
            if with_pixels:
                columns.append(_list_column(thumbs.reshape(n, -1), valid))
                names.append("pixels")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_at_once(batches):
        statuses = [
            "empty" if not content else "undecodable" if decode_rgb(content) is None else "ok"
            for content in batch.column("content").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("length"), pa.array(statuses, pa.string())], names=["path", "length", "decode_status"]
        )


def spread_for_decoding(files: DataFrame) -> DataFrame:
    """The files as they are read if enough tasks read them, else dealt evenly to tasks of limited work.

    An archive table of few part files is read by few tasks, however large it is,
    and decoding costs far more than moving the bytes once. One with at least as many
    part files as there are shuffle partitions is decoded where it is read, unless a task
    would read too many images. Images and bytes are counted without reading any content.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = F.sum("length") if "length" in files.columns else F.lit(0)
    work = F.greatest(F.count(F.lit(1)) / IMAGES_PER_TASK, F.coalesce(held, F.lit(0)) / BYTES_PER_TASK)
    most, total = files.groupBy(F.spark_partition_id()).agg(work.alias("work")).agg(F.max("work"), F.sum("work")).first()
    if len(files.inputFiles()) >= tasks and (most or 0) <= 1:
        return files
    return files.repartition(max(tasks, math.ceil(total or 0)))


def decode_archive(files: DataFrame, side: int = THUMBNAIL_SIDE, with_pixels: bool = False) -> DataFrame:
    """Decode every file to ``decode_status`` ('ok', 'empty', 'undecodable') and 18 features.

    With ``with_pixels`` the ``side`` x ``side`` RGB thumbnail (row-major,
    channels interleaved, in [0, 1]) is returned as well.
    """
    schema = "path string, decode_status string, features array<double>"
    if with_pixels:
        schema += ", pixels array<double>"
    return spread_for_decoding(files.select("path", "length", "content")).mapInArrow(_decode_batches(side, with_pixels), schema)


def check_archive(files: DataFrame) -> DataFrame:
    """``path, length, decode_status`` of every file, without thumbnails or features."""
    return spread_for_decoding(files.select("path", "length", "content")).mapInArrow(
        _check_batches, "path string, length bigint, decode_status string"
    )


def image_thumbnails(files: DataFrame, side: int = THUMBNAIL_SIDE, extension: str = IMAGE_EXTENSION) -> DataFrame:
    """Every archived image decoded on the cluster into a thumbnail scaled to [0, 1]."""
    decoded = decode_archive(image_files_of_kind(files, extension), side, with_pixels=True)
    return decoded.select(
        "path", "decode_status", F.lit(side).alias("side"), "pixels"
    )


def image_decode_failures(files: DataFrame, extension: str = IMAGE_EXTENSION) -> DataFrame:
    """Image files that are empty or do not decode, with their stored length."""
    checked = check_archive(image_files_of_kind(files, extension))
    return checked.filter(F.col("decode_status") != "ok").select("path", "length", F.col("decode_status").alias("reason"))


def case_keys(metadata: DataFrame) -> DataFrame:
    return metadata.select("image", "split").dropDuplicates()


def image_lookup(metadata: DataFrame, files: DataFrame, root: str = IMAGE_ROOT, extension: str = IMAGE_EXTENSION) -> DataFrame:
    """Each distinct (image, split) with its archive path, or null when no such file exists.

    Only the ``path`` column of the archive is read.
    """
    keys = case_keys(metadata).withColumn("_path", expected_path(root, extension))
    existing = files.select(F.col("path").alias("_path")).withColumn("_exists", F.lit(True))
    joined = keys.join(existing, "_path", "left")
    return joined.select("image", "split", F.when(F.col("_exists"), F.col("_path")).alias("path"))


def _image_status():
    return (
        F.when(F.col("decode_status").isNull(), F.lit("absent"))
        .when(F.col("decode_status") == "ok", F.lit("ok"))
        .otherwise(F.lit("corrupt"))
    )


def image_status(metadata: DataFrame, files: DataFrame, root: str = IMAGE_ROOT, extension: str = IMAGE_EXTENSION) -> DataFrame:
    """Per distinct (image, split): whether its file is 'ok', 'corrupt' or 'absent'."""
    keys = case_keys(metadata).withColumn("_path", expected_path(root, extension))
    checked = check_archive(image_files_of_kind(files, extension)).select(F.col("path").alias("_path"), "decode_status")
    return keys.join(checked, "_path", "left").select("image", "split", _image_status().alias("image_status"))


def image_features(metadata: DataFrame, files: DataFrame, root: str = IMAGE_ROOT, extension: str = IMAGE_EXTENSION) -> DataFrame:
    """Per distinct (image, split): image status and 18 channel statistics, zeros when unusable."""
    keys = case_keys(metadata).withColumn("_path", expected_path(root, extension))
    decoded = decode_archive(image_files_of_kind(files, extension)).withColumnRenamed("path", "_path")
    joined = keys.join(decoded, "_path", "left")
    zeros = F.array_repeat(F.lit(0.0), FEATURE_COUNT)
    return joined.select(
        "image",
        "split",
        _image_status().alias("image_status"),
        F.when(F.col("decode_status") == "ok", F.col("features")).otherwise(zeros).alias("features"),
    )


def missing_images_by_group(statuses: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per split and ``age_x_sex``: cases, and how many lack a usable image.

    An image with several groups within a split counts in each.
    """
    groups = demographics.select("image", "split", "age_x_sex").dropDuplicates()
    joined = groups.join(statuses.select("image", "split", "image_status"), ["image", "split"], "left")
    per_group = joined.groupBy("split", "age_x_sex").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("image_status") == "ok").alias("ok_images"),
        F.count_if(F.col("image_status") == "absent").alias("absent_images"),
        F.count_if(F.col("image_status") == "corrupt").alias("corrupt_images"),
    )
    return per_group.withColumn(
        "unusable_pct", F.lit(100.0) * (F.col("absent_images") + F.col("corrupt_images")) / F.col("cases")
    )


def _resize_decoded_batches(side: int):
    """Resize images already decoded by Spark's image source (BGR or grey bytes) and compute features."""
    pixels_per_image = side * side

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            heights = batch.column("height").to_pylist()
            widths = batch.column("width").to_pylist()
            channels = batch.column("nChannels").to_pylist()
            data = batch.column("data").to_pylist()
            n = len(heights)
            statuses = []
            thumbs = np.zeros((n, pixels_per_image, 3))
            valid = np.zeros(n, dtype=bool)
            for i in range(n):
                h, w, c, raw = heights[i], widths[i], channels[i], data[i]
                if not raw or h is None or h < 1 or w < 1 or c not in (1, 3, 4):
                    statuses.append("undecodable")
                    continue
                pixels = np.frombuffer(raw, dtype=np.uint8).reshape(h, w, c)
                rgb = np.repeat(pixels, 3, axis=2) if c == 1 else pixels[:, :, 2::-1]
                thumbs[i] = resize_rgb(rgb, side).reshape(-1, 3) / 255.0
                valid[i] = True
                statuses.append("ok")
            features = np.zeros((n, FEATURE_COUNT))
            if valid.any():
                features[valid] = channel_statistics(thumbs[valid])
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(statuses, pa.string()), _list_column(features, valid)],
                names=["path", "decode_status", "features"],
            )

    return run


def decode_image_folder(spark, folder: str, file_glob: str = "*.jpg", side: int = THUMBNAIL_SIDE) -> DataFrame:
    """Decode an archive stored as image files with Spark's image source, then resize and describe.

    The JVM decoder (any format it reads, JPEG and PNG included) runs on the
    executors that read each file; only the resize and the 18 statistics run
    in Python, on Arrow batches. Files that fail to decode are kept with
    status 'undecodable'. Paths are as Spark reports them (``file:/...``).
    """
    decoded = (
        spark.read.format("image")
        .option("dropInvalid", "false")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    rows = decoded.select(
        F.col("image.origin").alias("path"), "image.height", "image.width", "image.nChannels", "image.data"
    )
    return rows.mapInArrow(_resize_decoded_batches(side), "path string, decode_status string, features array<double>")


def image_features_from_folder(
    metadata: DataFrame, decoded: DataFrame, root: str, extension: str = ".jpg"
) -> DataFrame:
    """Per distinct (image, split): status and features from a decoded image folder (see above)."""
    keys = case_keys(metadata).withColumn("_path", expected_path(root, extension))
    joined = keys.join(decoded.withColumnRenamed("path", "_path"), "_path", "left")
    zeros = F.array_repeat(F.lit(0.0), FEATURE_COUNT)
    return joined.select(
        "image",
        "split",
        _image_status().alias("image_status"),
        F.when(F.col("decode_status") == "ok", F.col("features")).otherwise(zeros).alias("features"),
    )
