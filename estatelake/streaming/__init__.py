"""Structured Streaming forms of the store upsert, the daily rollup and price-change events.

All three read scrape observations with the file source and process each
micro-batch with ``foreachBatch``.  Progress lives in the stream checkpoint;
micro-batches only append rows, and repeated rows count once, so a batch that is
re-run after a restart has no further effect.  At the end of a run the results
are brought up to date from what was appended and committed as a snapshot.
"""
