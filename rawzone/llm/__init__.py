"""Preparing text for language-model training: filters, deduplication, decontamination, packing.

Every operator takes and returns DataFrames and works on whole texts.  Each
module also has a function of ``(spark, folder)`` that applies its operator to
the tables of a folder and returns the result per row.
"""
