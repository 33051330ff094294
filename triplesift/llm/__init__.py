"""Prepare a text corpus for training a language model: filter, deduplicate, mix, pack and shard.

Unless documented otherwise, operators return the input columns followed by their output columns.
An output column replaces any input column of the same name; no other column names are reserved.
"""
