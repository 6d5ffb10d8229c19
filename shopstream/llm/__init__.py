"""Preparing text for language-model training: cleaning, deduplication, encoding, packing, scoring.

Every operator takes and returns DataFrames and works on whole texts. Unless an operator says
otherwise, a null text counts as an empty one, extra columns are ignored, repeated rows are treated
as rows of their own, and an empty table gives an empty result.
"""
