"""Structured Streaming jobs over store notifications.

Each job reads notification files as a stream, keeps its state in the checkpoint (so a restart
neither repeats nor loses an event) and writes every micro-batch's updated rows, tagged with the
batch id, to an output folder through ``foreachBatch``. A replayed batch writes identical rows
again, so readers take, per key, the row of the greatest batch id: the result is exactly once.
No watermark is set, because late notifications - even days late - must still count.
"""
