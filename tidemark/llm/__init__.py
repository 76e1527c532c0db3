"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the query
that applies it to the corpus tables of a data folder. Nothing outside this
package imports it.
"""
