"""Structured Streaming jobs over landed feed files and appended score runs.

Every job reads a landing folder with a declared schema, records progress in
its checkpoint folder and writes through ``foreachBatch`` in a way that a
micro-batch replayed after a failure leaves the outputs as if it ran once.
"""
