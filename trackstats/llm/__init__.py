"""Text operators that prepare documents and web pages for training language models.

Each module holds one operator: functions from DataFrames to DataFrames that work on whole texts.
``trackstats.llm.queries`` applies them to the tables of a folder.
"""
