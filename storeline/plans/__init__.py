"""The retail sales model, written with the generic operators.

The same transforms serve the batch path (everything recomputed from the
landed rows) and the streaming path (``storeline.streaming``); only readers and
writers differ.
"""
