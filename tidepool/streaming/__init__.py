"""Structured Streaming forms of the jobs.

Sources are replayable folders of Parquet files read with ``readStream``;
a checkpoint location makes every query resume where it stopped.  Jobs whose
semantics depend on arrival order within a key or across all rows (per-row
watermarks, count windows) run their logic per micro-batch in
``foreachBatch`` or keep per-key state with ``applyInPandasWithState``, and
store what they write by batch id so that a replayed batch overwrites its
own output instead of adding to it.
"""
