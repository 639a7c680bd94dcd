"""Jobs that prepare text corpora for training language models.

Each operator takes DataFrames and column names; :mod:`flowsieve.llm.queries`
applies them to a folder of tables. Words are runs of characters other than the
space and the control characters 9 to 13.
"""
