"""Split a micro-batch of new files into separately committed sub-batches."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import functions as F

from passagework.sources.files import Listing
from passagework.sources.tables import FolderTable
from passagework.streaming.batches import MicroBatch

SUB_BATCH_BYTES = 64 << 30


def split_file_batch(
    batch: MicroBatch, output_table: FolderTable, sub_batch_bytes: int = SUB_BATCH_BYTES
) -> Iterator[tuple[MicroBatch, Listing]]:
    """Yield sub-batches of about ``sub_batch_bytes``, skipping those already in ``output_table``.

    A backlog is committed incrementally, so a restart repeats only the interrupted sub-batch. The
    sub-batch count is saved first, so a replay uses the same split even if the setting changes.
    """
    files = Listing.of(batch.rows)
    if not files.count:
        return
    property_key = f"parts of {batch.stream_id}"
    saved_batch_id, num_parts = output_table.properties().get(
        property_key, (None, None)
    )
    if saved_batch_id != batch.number:
        num_parts = max(1, -(-files.bytes // sub_batch_bytes))
        output_table.set_properties(**{property_key: (batch.number, num_parts)})
    bucket = F.pmod(F.xxhash64("path"), F.lit(num_parts))
    for sub_batch in (replace(batch, part=part_id) for part_id in range(num_parts)):
        if not sub_batch.has_appended(output_table):
            sub_batch_files = (
                files
                if num_parts == 1
                else Listing.of(files.rows.filter(bucket == sub_batch.part))
            )
            if sub_batch_files.count:
                yield sub_batch, sub_batch_files
