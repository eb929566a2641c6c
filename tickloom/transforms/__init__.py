"""Transformations from polls to messages, quotes, prices and points.

Functions that only project and filter work the same on static and streaming DataFrames.
"""
