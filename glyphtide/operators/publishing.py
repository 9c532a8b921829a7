"""Publish an image collection as a stream of messages."""

import math
import threading
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, overlay, pmod, reflect, unix_micros

from glyphtide.functions.draws import DEFAULT_SEED, draw
from glyphtide.functions.pixels import is_image_array, unpack_pixels
from glyphtide.functions.times import SECOND
from glyphtide.operators import ordered
from glyphtide.sources.scratch import materialize
from glyphtide.sources.topics import Topic

# Batch size for a producer running with no message limit and no send interval.
_MESSAGES_PER_BURST = 1_000_000


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the images that have exactly 64 finite pixels and a label."""
    return images.filter(col("label").isNotNull() & is_image_array("pixels"))


def resample(
    indexed_rows: DataFrame,
    slot_count: int,
    count: int,
    seed: int = DEFAULT_SEED,
    skip: int = 0,
) -> DataFrame:
    """Sample exactly ``count`` rows uniformly with replacement, numbered by ``draw_no`` from 0.

    Each draw selects a row by its ``slot``. Slots are sampled evenly, so the join key isn't skewed.
    The draws start after the first ``skip`` in the seeded sequence and are independent of those.
    """
    if count > 0 and slot_count == 0:
        raise ValueError("there are no rows to draw from")
    random_value = draw("resample", seed, col("id") + skip)
    sampled_slot = pmod(random_value, lit(max(slot_count, 1))).alias("slot")
    draws = indexed_rows.sparkSession.range(count).select(
        col("id").alias("draw_no"), sampled_slot
    )
    return draws.join(indexed_rows, "slot").drop("slot")


def wall_clock_produce_time() -> Column:
    """Return the executor's wall-clock time in epoch seconds, evaluated per row.

    Spark's current timestamp is fixed per query, which would make equal images look like resends.
    """
    now = reflect(lit("java.time.Instant"), lit("now")).cast("timestamp")
    return unix_micros(now) / SECOND


def evenly_spaced_produce_times(
    first_produce_time: float, interval_seconds: float = 1.0
) -> Column:
    """Return deterministic, evenly spaced produce times for ``ImageProducer.send``."""
    return col("draw_no") * float(interval_seconds) + float(first_produce_time)


class ImageProducer:
    """Publishes randomly sampled images as UTF-8 JSON, keyed by ``image_id``.

    Images are read, indexed and serialised once, however often they are sampled. The random
    sequence resumes from the sum of the topic's end offsets, so a rerun doesn't repeat it.
    """

    def __init__(self, images: DataFrame, topic: Topic, seed: int = DEFAULT_SEED):
        image_fields = ", ".join([*unpack_pixels("pixels"), "label"])
        json_expr = f"binary(to_json(struct({image_fields}))) AS image"
        encoded = materialize(
            filter_valid_images(images).selectExpr("image_id", json_expr)
        )
        self.population = encoded.count()
        self._slots = ordered.with_random_slots(
            encoded, "image_id", self.population, seed
        )
        self._drawn = topic.end_offsets().agg(F.sum("end_offset")).first()[0] or 0
        self._topic = topic
        self._seed = seed

    def send(self, count: int, produce_time: Column | None = None) -> None:
        """Publish a batch of ``count`` messages, timestamped with the send time.

        ``produce_time`` overrides the timestamp and may reference the 0-based ``draw_no`` column.
        """
        produce_time = (
            wall_clock_produce_time() if produce_time is None else produce_time
        )
        json_prefix = concat(
            lit('{"produce_timestamp":'), produce_time.cast("string"), lit(",")
        )
        # The prefix replaces the opening brace of the image JSON.
        value = overlay("image", json_prefix.cast("binary"), pos=1, len=1)
        self._topic.publish(
            resample(
                self._slots, self.population, count, self._seed, self._drawn
            ).select(
                col("draw_no").alias("message_no"),
                col("image_id").cast("string").cast("binary").alias("msg_key"),
                value.alias("msg_value"),
            )
        )
        self._drawn += count

    def run(
        self,
        limit: int | None,
        interval_seconds: float = 0,
        stop: threading.Event | None = None,
    ) -> None:
        """Send one message per interval, until ``limit`` have been sent or ``stop`` is set.

        Messages that become due during a write are batched into the next one.
        """
        if (limit or 0) < 0 or interval_seconds < 0:
            raise ValueError("neither the limit nor the interval can be negative")
        if limit is None or interval_seconds:
            # Checkpoint to avoid reindexing the images on each of the many writes that follow.
            self._slots = materialize(self._slots)
        stop = stop or threading.Event()
        start_time = time.monotonic()
        sent_count = 0
        while sent_count != limit and not stop.wait(
            start_time + sent_count * interval_seconds - time.monotonic()
        ):
            if interval_seconds:
                due_count = max(
                    1,
                    math.floor((time.monotonic() - start_time) / interval_seconds)
                    + 1
                    - sent_count,
                )
            else:
                due_count = limit or _MESSAGES_PER_BURST
            batch_size = (
                due_count if limit is None else min(due_count, limit - sent_count)
            )
            self.send(batch_size)
            sent_count += batch_size
