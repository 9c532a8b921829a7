"""Compact encoding of usable rows as training examples that are cheap to cache and shuffle.

Nearly all images have integer pixels from 0 to 255 and are stored as 64 bytes, an eighth of their
size as doubles. The remaining images also store their exact values in ``other_pixels``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from glyphtide.functions.numeric import ColumnOrName
from glyphtide.learning.network import pixel_matrix
from glyphtide.learning.scoring import map_images
from glyphtide.schemas import PIXEL_COLUMNS

IMAGE_SCHEMA = {"pixel_bytes": "binary", "other_pixels": "array<double>"}
EXAMPLES_SCHEMA = {"sample_id": "bigint", "label": "int"} | IMAGE_SCHEMA


def to_examples(df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Convert usable rows to ``EXAMPLES_SCHEMA``, passing ``extra_cols`` through."""
    return map_images(
        df, ["sample_id", "label", *extra_cols], IMAGE_SCHEMA, encode_images
    )


def encode_images(rows: pa.RecordBatch) -> list[pa.Array]:
    """Encode a batch's ``pixels``, which must be finite, as the ``IMAGE_SCHEMA`` columns."""
    pixels = pixel_matrix(rows["pixels"])
    with np.errstate(invalid="ignore"):
        pixel_bytes = pixels.astype(np.uint8)
    fits_uint8 = (pixel_bytes == pixels).all(axis=1)
    fixed_binary = pa.Array.from_buffers(
        pa.binary(len(PIXEL_COLUMNS)), len(rows), [None, pa.py_buffer(pixel_bytes)]
    )
    return [
        fixed_binary.cast(pa.binary()),
        rows["pixels"].take(pa.array(np.arange(len(rows)), mask=fits_uint8)),
    ]


def decode_pixels(examples: pa.RecordBatch) -> np.ndarray:
    """Decode a batch of examples into a matrix of the exact original pixel values."""
    pixel_bytes = examples["pixel_bytes"]
    fallback_pixels = examples["other_pixels"]
    num_bytes = len(examples) * len(PIXEL_COLUMNS)
    byte_offset = pixel_bytes.offset * len(PIXEL_COLUMNS)
    values = np.frombuffer(pixel_bytes.buffers()[-1], np.uint8, num_bytes, byte_offset)
    pixels = values.reshape(-1, len(PIXEL_COLUMNS)).astype(np.float64)
    has_fallback = fallback_pixels.is_valid().to_numpy(zero_copy_only=False)
    pixels[has_fallback] = pixel_matrix(fallback_pixels)
    return pixels
