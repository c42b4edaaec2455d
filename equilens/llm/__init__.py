"""Operators that prepare text, page, chat and vector tables for model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a small job that applies it to a folder of tables.
"""
