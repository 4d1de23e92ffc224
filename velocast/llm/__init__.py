"""Preparation of language-model training data: tokenising, searching, filtering, packing.

Every operator takes DataFrames and returns a DataFrame. Nothing outside this
package imports it.
"""
