"""Structured Streaming forms of the stateful operators.

Keyed folds run in ``applyInPandasWithState``: each micro-batch hands one
key's new rows to a pandas function together with the key's state, and the
function emits one row per input (append mode).  Windows run as watermarked
streaming aggregations.
"""
