"""Independent reference decoding with the JDK's image codecs, accessed through Spark's JVM."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession


def decode_image(spark: SparkSession, content: bytes) -> np.ndarray:
    """Decode a PNG, JPEG or TIFF image into an array of shape (channels, rows, cols)."""
    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(bytes(content))
    )
    raster = image.getRaster()
    width = image.getWidth()
    height = image.getHeight()
    samples = raster.getDataElements(0, 0, width, height, None)
    if isinstance(samples, (bytes, bytearray)):
        values = np.frombuffer(samples, np.uint8).astype(np.int64)
    else:
        buffer = jvm.java.nio.ByteBuffer.allocate(8 * len(samples))
        buffer.asDoubleBuffer().put(samples)
        values = np.frombuffer(buffer.array(), ">f8")
    return values.reshape(height, width, -1).transpose(2, 0, 1)
