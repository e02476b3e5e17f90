"""Structured Streaming jobs over the request log and file deliveries.

Every job follows one pattern.  The source is read as a file stream; replayed
request ids are dropped by Spark's watermarked de-duplication (its state is
bounded by the watermark); the rows of each micro-batch are processed by
``foreachBatch`` as an ordinary DataFrame and written under a folder named by
the batch id, with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it.  The checkpoint keeps offsets and state,
so a restart neither loses nor repeats input.  Final results are read back
from the written tables.
"""
