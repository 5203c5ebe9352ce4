"""Training-data operators: format, extract, de-duplicate, filter, redact, mix, shard and pack text corpora.

Every operator takes and returns DataFrames, reads only the columns it names
(so extra columns never clash) and works on whole texts.  ``queries`` applies
each one to the tables of a data folder.
"""
